"""Log-line runs over a tables folder: import, per-shape parses, severity
labels and time normalisation."""

from __future__ import annotations


from errlens.functions.text import classify_severity as severity_label
from errlens.operators import ingest, loglines
from errlens.plans.reports import REPORT_CLOCK
from errlens.plans.store import materialize, write_occurrences
from errlens.session import new_run_dir, use_utc
from errlens.sources.tables import Tables


def _t(spark, tables_dir):
    use_utc(spark)
    return Tables(spark, tables_dir)


def import_log_lines(spark, tables_dir, as_of=REPORT_CLOCK, retention_days=30, out_dir=None):
    """Parse the log lines, drop old and unparseable ones, and append the
    records to the occurrences as their own day-partitioned batch."""
    t = _t(spark, tables_dir)
    out_dir = new_run_dir(spark, "log_import", out_dir)
    recs = materialize(loglines.parse_log_lines(t.log_lines, as_of, retention_days), f"{out_dir}/records.parquet")
    write_occurrences(ingest.to_occurrences(recs, t.occurrences, as_of), f"{out_dir}/occurrences_batch/batch_id=1")
    return recs


def parse_php_lines(spark, tables_dir, as_of=REPORT_CLOCK):
    """PHP error-log lines parsed into time, severity, message, file and line."""
    lines = _t(spark, tables_dir).log_lines.select("line_id", "value")
    return loglines.parse_lines(lines, as_of, shapes=("php",)).select(*loglines.RECORD_COLUMNS).distinct()


def parse_bracket_lines(spark, tables_dir, as_of=REPORT_CLOCK):
    """'[time] message' and '[time]level: message' log lines parsed."""
    lines = _t(spark, tables_dir).log_lines.select("line_id", "value")
    return loglines.parse_lines(lines, as_of, shapes=("app", "level")).select(
        "line_id", "ts", "ts_parsed", "severity", "message", "context").distinct()


def classify_severity(spark, tables_dir):
    """Each occurrence message labelled with a severity from ranked keyword groups."""
    occ = _t(spark, tables_dir).occurrences
    return occ.select("id", severity_label("message").alias("label"))


def normalize_timestamps(spark, tables_dir, as_of=REPORT_CLOCK):
    """Bracketed time of every log line as a timestamp, flagged when unreadable."""
    return loglines.normalize_timestamps(_t(spark, tables_dir).log_lines, as_of)
