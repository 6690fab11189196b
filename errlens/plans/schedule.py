"""Runs over a store of tables: a week of scheduled imports, changes that overlap,
and a report on what an import left."""

from __future__ import annotations

import datetime as dt

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errlens.functions.times import as_of_datetime, ntz
from errlens.operators import ingest
from errlens.plans import history
from errlens.plans.importer import ntz_minus_text
from errlens.plans.reports import REPORT_CLOCK
from errlens.plans.store import TableSet, read_raw
from errlens.session import new_run_dir, use_utc

# Error types that the team of the chat module has looked at and hidden.
HIDDEN_PATH = "/Chat/"

RUN_REPORT = ("run_at timestamp_ntz, imported bigint, skipped bigint, errors bigint, occurrences bigint, error_types bigint, "
              "ledger bigint, hidden bigint")


def _new_store(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None) -> str:
    use_utc(spark)
    store = new_run_dir(spark, job, out_dir)
    history.start_store(spark, store, TableSet.from_tables_dir(tables_dir))
    return store


def _types_below(types: DataFrame, path: str) -> DataFrame:
    return types.filter(F.contains("file", F.lit(path))).select("fingerprint")


def _hidden(tables: TableSet, spark: SparkSession) -> DataFrame:
    """Occurrences whose error type is ignored."""
    ignored = tables.read_error_types(spark).filter("ignored").select("fingerprint")
    return tables.read_occurrences(spark).join(ignored, "fingerprint", "left_semi")


def scheduled_imports(spark: SparkSession, tables_dir: str, last_run=REPORT_CLOCK, runs: int = 7,
                      retention_days: int = ingest.DEFAULT_RETENTION_DAYS, limit: int | None = ingest.DEFAULT_IMPORT_LIMIT,
                      max_rows: int | None = ingest.DEFAULT_MAX_ROWS, out_dir: str | None = None) -> DataFrame:
    """A week of daily imports, each from the tables that the run before left, with a report per run.

    Each run sees the files that existed at its time. Error types hidden before
    the first run stay hidden while they exist.
    """
    store = _new_store(spark, tables_dir, "scheduled_imports", out_dir)
    given = history.current_tables(spark, store)
    history.ignore_stored_types(spark, store, _types_below(given.read_error_types(spark), HIDDEN_PATH), as_of=last_run)
    raw, report = read_raw(spark, tables_dir), []
    for days_ago in reversed(range(runs)):
        run_at = as_of_datetime(last_run) - dt.timedelta(days=days_ago)
        present = raw.filter(F.col("mtime").isNull() | (F.col("mtime") <= ntz(run_at)))
        result = history.import_into_store(spark, present, store, run_at, retention_days, limit, max_rows)
        tables, counts = result.retained, result.report.first()
        report.append((run_at, counts["imported"], counts["skipped"], counts["errors"],
                       tables.read_occurrences(spark).count(), tables.read_error_types(spark).count(),
                       tables.read_ledger(spark).count(), _hidden(tables, spark).count()))
    return spark.createDataFrame(report, RUN_REPORT)  # one row per run


def overlapping_changes(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, analyzed_before="2026-01-08 00:00:00",
                        out_dir: str | None = None) -> DataFrame:
    """An import, a hiding of error types and a marking of occurrences start at once from the same tables.

    Returns each error type left with its flag, count, and stored and analyzed occurrences.
    """
    store = _new_store(spark, tables_dir, "overlapping_changes", out_dir)
    seen = history.current_version(spark, store)
    hide = _types_below(seen[1].read_error_types(spark), HIDDEN_PATH)
    mark = seen[1].read_occurrences(spark).filter(F.col("ts") < ntz(analyzed_before)).select("id")
    changes = [lambda: history.import_into_store(spark, read_raw(spark, tables_dir), store, as_of, seen=seen),
               lambda: history.ignore_stored_types(spark, store, hide, as_of=as_of, seen=seen),
               lambda: history.mark_stored_analyzed(spark, store, mark, seen=seen)]
    failed: list[Exception] = []

    def run(change) -> None:
        try:
            change()
        except Exception as error:  # raised below, in the thread that asked for the changes
            failed.append(error)

    threads = [InheritableThread(target=run, args=(change,)) for change in changes]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    if failed:
        raise failed[0]
    tables = history.current_tables(spark, store)
    stored = tables.read_occurrences(spark).groupBy("fingerprint").agg(
        F.count("*").alias("stored"), F.count_if("analyzed").alias("analyzed"))
    return (tables.read_error_types(spark).select("fingerprint", "ignored", "occurrence_count").join(stored, "fingerprint", "left")
            .fillna(0, ["stored", "analyzed"]))


def import_and_report(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Import the error files, then report the failing source files of the last week from the tables it left.

    Per file: its occurrences, how many of them are new, hidden, of how many
    types, how many of those are new, and the latest time.
    """
    store = _new_store(spark, tables_dir, "import_and_report", out_dir)
    given = history.current_tables(spark, store)
    last_id = given.read_occurrences(spark).agg(F.max("id")).first()[0] or 0
    history.import_into_store(spark, read_raw(spark, tables_dir), store, as_of)
    tables = history.current_tables(spark, store)
    known = given.read_error_types(spark).select("fingerprint", F.lit(True).alias("known"))
    types = tables.read_error_types(spark).select("fingerprint", "ignored").join(known, "fingerprint", "left")
    recent = tables.read_occurrences(spark, since=ntz_minus_text(as_of, days)).filter(F.col("file") != "")
    # Counted per file and type first, so that a busy type meets its row once per file.
    per_type = recent.groupBy("file", "fingerprint").agg(
        F.count("*").alias("n"), F.count_if(F.col("id") > last_id).alias("new"), F.max("ts").alias("latest"))
    is_new = F.col("ignored").isNotNull() & F.col("known").isNull()
    return (per_type.join(types, "fingerprint", "left").groupBy("file").agg(
        F.sum("n").alias("total"), F.sum("new").alias("imported"),
        F.coalesce(F.sum(F.when(F.col("ignored"), F.col("n"))), F.lit(0)).alias("hidden"),
        F.count("fingerprint").alias("types"), F.count_if(is_new).alias("new_types"), F.max("latest").alias("latest")))
