"""Triage and retention runs over a tables folder: ignore and unignore types,
mark analyzed, orphan cleanup, age and count retention, deletes, retention
changes and resets.

Runs that change tables write the new contents under a fresh run folder and
return what the caller needs to check them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from errlens import schemas
from errlens.operators import retention, triage
from errlens.plans.reports import REPORT_CLOCK
from errlens.plans.store import read_with_schema, write_occurrences, write_table
from errlens.session import new_run_dir, use_utc
from errlens.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def ignore_error_types(spark, tables_dir, as_of=REPORT_CLOCK, file_part="/Chat/", user_id=6,
                       note="bulk: chat module"):
    """Ignore every type whose file contains ``file_part``."""
    types = _t(spark, tables_dir).error_types
    chosen = types.filter(F.col("file").contains(file_part)).select("fingerprint")
    return triage.ignore_types(types, chosen, user_id, note, as_of).select(
        "fingerprint", "ignored", "ignored_at", "ignored_by", "note")


def unignore_error_types(spark, tables_dir):
    """Unignore the ignored types that carry no note (null or blank)."""
    types = _t(spark, tables_dir).error_types
    blank_note = F.col("note").isNull() | F.col("note").rlike(r"^\s*$")
    chosen = types.filter(F.col("ignored") & blank_note).select("fingerprint")
    return triage.unignore_types(types, chosen).select("fingerprint", "ignored", "ignored_at", "ignored_by", "note")


def mark_analyzed(spark, tables_dir):
    """Mark the occurrences named by the request records as analyzed."""
    t = _t(spark, tables_dir)
    return triage.mark_analyzed(t.occurrences, t.requests).select("id", "analyzed")


def drop_orphan_types(spark, tables_dir):
    """Error types that at least one stored occurrence still refers to."""
    t = _t(spark, tables_dir)
    return triage.drop_orphan_types(t.error_types, t.occurrences).select("fingerprint", "occurrence_count", "ignored")


def ignored_types_report(spark, tables_dir):
    """Ignored error types with the number of stored rows they hide, newest ignore first."""
    t = _t(spark, tables_dir)
    return triage.ignored_types_report(t.error_types, t.occurrences)


def expire_by_age(spark, tables_dir, as_of=REPORT_CLOCK, days=30):
    """Ids of the occurrences the age retention keeps."""
    return retention.expire_by_age(_t(spark, tables_dir).occurrences, days, as_of).select("id")


def drop_expired(spark, tables_dir, as_of=REPORT_CLOCK, days=30):
    """Occurrences inside the retention period (id and time); older ones are dropped."""
    return retention.expire_by_age(_t(spark, tables_dir).occurrences, days, as_of).select("id", "ts")


def keep_newest(spark, tables_dir, as_of=REPORT_CLOCK, days=30, n=10000):
    """Ids and ranks of the newest rows the count retention keeps, after age retention."""
    occ = retention.expire_by_age(_t(spark, tables_dir).occurrences.select("id", "ts"), days, as_of)
    return retention.keep_newest(occ, n).select("id", "rank")


def retention_report(spark, tables_dir, as_of=REPORT_CLOCK, days=30, max_rows=10000):
    """Rows the scheduled cleanup deletes by age and by count, and the rows kept."""
    return retention.retention_counts(_t(spark, tables_dir).occurrences.select("ts"), days, max_rows, as_of)


def delete_occurrences(spark, tables_dir, out_dir=None):
    """Delete the analyzed occurrences, drop orphaned types, write both tables."""
    t = _t(spark, tables_dir)
    occ = t.occurrences
    kept, kept_types = retention.delete_occurrences(occ, t.error_types, occ.filter("analyzed").select("id"))
    out_dir = new_run_dir(spark, "delete", out_dir)
    path = write_occurrences(kept, f"{out_dir}/occurrences")
    write_table(kept_types, f"{out_dir}/error_types.parquet")
    return read_with_schema(spark, path, schemas.OCCURRENCES).select("id", "fingerprint")


def change_retention(spark, tables_dir, as_of=REPORT_CLOCK, old_days=30, new_days=14, out_dir=None):
    """Apply a retention change; writes the emptied ledger and orphan-free types."""
    t = _t(spark, tables_dir)
    occ, types, ledger = retention.change_retention(t.occurrences, t.error_types, t.ledger, old_days, new_days,
                                                    as_of)
    out_dir = new_run_dir(spark, "retention_change", out_dir)
    path = write_occurrences(occ, f"{out_dir}/occurrences")
    write_table(types, f"{out_dir}/error_types.parquet")
    write_table(ledger, f"{out_dir}/ledger.parquet")
    return read_with_schema(spark, path, schemas.OCCURRENCES).select("id")


def reset_tables(spark, tables_dir, scope="all", out_dir=None):
    """Empty the ledger or all three tables; writes them with their schemas."""
    t = _t(spark, tables_dir)
    tables = {"occurrences": t.occurrences, "error_types": t.error_types, "ledger": t.ledger}
    after = retention.reset_tables(tables, scope)
    out_dir = new_run_dir(spark, "reset", out_dir)
    counts = None
    for name in ["occurrences", "error_types", "ledger"]:
        path = write_table(after[name], f"{out_dir}/{name}.parquet")
        before = tables[name].select(F.lit(1).alias("b"), F.lit(0).alias("a"))
        written = read_with_schema(spark, path, schemas.TABLES[name]).select(F.lit(0).alias("b"), F.lit(1).alias("a"))
        row = before.unionByName(written).agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("rows_before"),
            F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("rows_after"))
        counts = row if counts is None else counts.unionByName(row)
    return counts
