"""Runs of the error-file steps over a tables folder: scan, cap, parse, and
the import's parts (unseen files, known codes, cap, outcomes, report, type
merge, append, ledger)."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from errlens.functions import text as tx
from errlens.operators import extract as ex
from errlens.operators import ingest
from errlens.plans.reports import REPORT_CLOCK
from errlens import schemas
from errlens.plans.store import read_with_schema, write_occurrences
from errlens.session import new_run_dir, use_utc
from errlens.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def scan_error_files(spark, tables_dir):
    """The error files that qualify for import, with code, size, time and identity."""
    return ex.scan_error_files(_t(spark, tables_dir).raw_files)


def cap_content(spark, tables_dir, max_bytes=tx.CONTENT_CAP_BYTES):
    """Each error file's content cut to its first 100 KiB, with the cut length and whether it was cut."""
    return ex.cap_content(_t(spark, tables_dir).raw_files, max_bytes)


def _texts(spark, tables_dir):
    raw = _t(spark, tables_dir).raw_files
    return raw.filter(F.col("content").isNotNull()).select("path", ex.capped_text("content").alias("text"))


def strip_request_data(spark, tables_dir):
    """Each error file's stack: the text before the request dump, and the marker that cut it."""
    stack, marker = ex.strip_request_data("text")
    return _texts(spark, tables_dir).select("path", stack.alias("stack"), marker.alias("marker"))


def locate_source(spark, tables_dir):
    """Failing source file and line of each error file."""
    file, line = ex.locate_source("text")
    return _texts(spark, tables_dir).select("path", file.alias("file"), line.alias("line"))


def fingerprint_errors(spark, tables_dir):
    """SHA-256 fingerprint of each error file's stack, the key that groups identical errors."""
    stack, _ = ex.strip_request_data("text")
    return _texts(spark, tables_dir).select("path", ex.fingerprint(stack).alias("fingerprint"))


def parse_error_files(spark, tables_dir):
    """One occurrence record per non-empty qualifying error file."""
    recs = ex.parse_error_files(_t(spark, tables_dir).raw_files)
    return recs.select("path", "code", "ts", "severity", "message", "stack", "file", "line", "fingerprint")


def unseen_files(spark, tables_dir):
    """Qualifying error files the ledger does not mark as read in full."""
    t = _t(spark, tables_dir)
    return ingest.unseen_files(t.raw_files, t.ledger).select("path", "code")


def ledger_drift(spark, tables_dir):
    """Every ledger row with the state of its file now: vanished, rotated,
    grown, shrunk or unchanged."""
    t = _t(spark, tables_dir)
    return ingest.ledger_drift(t.raw_files.select("path", "file_id", "mtime", "length"), t.ledger)


def drop_known_codes(spark, tables_dir):
    """Parsed error files whose code is not stored yet, one per code, first in import order."""
    t = _t(spark, tables_dir)
    return ingest.drop_known_codes(ex.parse_error_files(t.raw_files), t.occurrences).select("path", "code")


def cap_import(spark, tables_dir, limit=ingest.DEFAULT_IMPORT_LIMIT):
    """The newest files one import run admits (1,000 by default), ranked in import order."""
    return ingest.cap_import(_t(spark, tables_dir).raw_files, limit)


def import_outcomes(spark, tables_dir, as_of=REPORT_CLOCK, retention_days=ingest.DEFAULT_RETENTION_DAYS,
                    limit=ingest.DEFAULT_IMPORT_LIMIT):
    """Outcome and walk position of every qualifying file for one import run, before writing."""
    t = _t(spark, tables_dir)
    out = ingest.import_outcomes(t.raw_files, t.ledger, t.occurrences, as_of, retention_days, limit,
                                 with_rank=True)
    return out.select("path", "code", "rank", "outcome")


def import_report(spark, tables_dir, as_of=REPORT_CLOCK, retention_days=ingest.DEFAULT_RETENTION_DAYS,
                  limit=ingest.DEFAULT_IMPORT_LIMIT):
    """Counters of one import run: imported, skipped, errors, total, success, limit reached."""
    t = _t(spark, tables_dir)
    out = ingest.import_outcomes(t.raw_files, t.ledger, t.occurrences, as_of, retention_days, limit)
    return ingest.import_report(out, limit)


def merge_error_types(spark, tables_dir):
    """Error types after folding in every parsed error file: new types, counts, first and last seen."""
    t = _t(spark, tables_dir)
    return ingest.merge_error_types(t.error_types, ex.parse_error_files(t.raw_files))


def append_occurrences(spark, tables_dir, as_of=REPORT_CLOCK, out_dir=None):
    """Append every parsed record to the occurrences; the new rows are written
    as their own day-partitioned batch and the whole new table is returned."""
    t = _t(spark, tables_dir)
    occ = t.occurrences
    new_rows = ingest.to_occurrences(ex.parse_error_files(t.raw_files), occ, as_of)
    out_dir = new_run_dir(spark, "append", out_dir)
    path = write_occurrences(new_rows, f"{out_dir}/batch_id=1")
    from errlens.schemas import OCCURRENCE_COLUMNS
    return occ.select(*OCCURRENCE_COLUMNS).unionByName(
        read_with_schema(spark, path, schemas.OCCURRENCES).select(*OCCURRENCE_COLUMNS))


def update_ledger(spark, tables_dir, as_of=REPORT_CLOCK, retention_days=ingest.DEFAULT_RETENTION_DAYS,
                  limit=ingest.DEFAULT_IMPORT_LIMIT):
    """The ledger after one import run: files looked at upserted, others kept."""
    t = _t(spark, tables_dir)
    out = ingest.import_outcomes(t.raw_files, t.ledger, t.occurrences, as_of, retention_days, limit)
    return ingest.update_ledger(t.ledger, out, as_of)


def limit_widths(spark, tables_dir):
    """Occurrence text columns cut to their stored widths."""
    occ = _t(spark, tables_dir).occurrences
    return occ.select("id", *[tx.limit_width(c, n).alias(c) for c, n in
                              [("message", ingest.WIDTHS["message"]), ("file", ingest.WIDTHS["file"]),
                               ("context", ingest.WIDTHS["context"]), ("code", ingest.WIDTHS["code"])]])


def limit_path_widths(spark, tables_dir):
    """Error-type source paths shortened to their tail."""
    types = _t(spark, tables_dir).error_types
    return types.select("fingerprint", tx.limit_path_width("file", ingest.WIDTHS["file"]).alias("file"))
