"""Export runs: occurrences with their type's stack and ignore flag, as JSON Lines
or CSV part files, read back from what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from errlens.functions import redact as rd
from errlens.operators import redaction
from errlens.plans.browse import export_rows
from errlens.plans.redaction import SITE
from errlens.session import new_run_dir, use_utc
from errlens.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def export_occurrences_json(spark, tables_dir, out_dir=None):
    """Export every occurrence with stack and ignore flag as JSON Lines and
    return the files read back. They are compressed, since every row repeats
    the stack of its error type."""
    from errlens.sources.sinks import export_json

    rows = export_rows(spark, tables_dir)
    out_dir = new_run_dir(spark, "export_json", out_dir)
    path = export_json(rows, f"{out_dir}/occurrences.json", compression="gzip")
    schema = ("id BIGINT, ts STRING, severity STRING, message STRING, file STRING, line INT, code STRING, "
              "user_id BIGINT, session_id STRING, ip_address STRING, user_agent_hash STRING, context STRING, "
              "analyzed BOOLEAN, created_at STRING, fingerprint STRING, stack STRING, error_ignored BOOLEAN, "
              "rank BIGINT")
    return spark.read.schema(schema).json(path)


def export_occurrences_csv(spark, tables_dir, out_dir=None):
    """Export every occurrence as CSV, in no set order, and return the files read back."""
    from errlens.sources.sinks import export_csv

    t = _t(spark, tables_dir)
    out_dir = new_run_dir(spark, "export_csv", out_dir)
    path = export_csv(t.occurrences, f"{out_dir}/occurrences.csv")
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def support_bundle(spark: SparkSession, tables_dir: str, site: rd.Site = SITE, out_dir: str | None = None) -> DataFrame:
    """Export the occurrences with a request record for developers outside the team, redacted, as JSON Lines.

    The written files are searched for e-mail addresses before anyone gets them.
    """
    from errlens.sources.sinks import TIME_FORMAT, export_json

    t = _t(spark, tables_dir)
    rows = redaction.shareable_occurrences(t.occurrences, t.error_types, t.requests, site)
    path = export_json(rows, f"{new_run_dir(spark, 'support_bundle', out_dir)}/bundle.json")
    written = spark.read.schema(rows.schema).option("timestampNTZFormat", TIME_FORMAT).json(path)
    if not redaction.readable_addresses(written, ["message", "stack"]).isEmpty():
        raise RuntimeError(f"{path} holds readable e-mail addresses; don't share it")
    return written
