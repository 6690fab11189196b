"""Statistics: overview, activity over time, per-file reports and error patterns.

Every report is an exact aggregate over ``occurrences`` (or records of the same
shape). Time filters compare ``ts`` with literals, so they reach the Parquet
scan as pushed filters. Group keys with a hot value (one source file can carry
a third of the rows) are absorbed by Spark's partial aggregation before the
shuffle; per-file samples use a ranked window that Spark limits per partition
before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from errlens.functions import text as tx
from errlens.functions import times as tm
from errlens.operators.ranking import top_k
from errlens.session import shared_dir

FILE_SAMPLE_WIDTH = 120
CRITICAL_SEVERITIES = ["fatal_error", "parse_error"]
CRITICAL_PREVIEW = 100


def within_range(occ: DataFrame, as_of, range_name: str = "last_week") -> DataFrame:
    """Rows inside a named rolling range of the file and pattern reports."""
    return occ.filter(tm.within_report_range("ts", as_of, range_name))


def with_file(rows: DataFrame) -> DataFrame:
    """Rows whose file is non-null and non-empty."""
    return rows.filter(F.col("file").isNotNull() & (F.col("file") != ""))


def file_rollup(rows: DataFrame) -> DataFrame:
    """Per file: total, count per severity (a map sorted by key) and latest time."""
    per_sev = (with_file(rows).groupBy("file", "severity")
               .agg(F.count(F.lit(1)).alias("cnt"), F.max("ts").alias("latest")))
    return per_sev.groupBy("file").agg(
        F.sum("cnt").cast("long").alias("total"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("severity", "cnt")))).alias("by_severity"),
        F.max("latest").alias("latest"),
    )


def file_counts(rows: DataFrame) -> DataFrame:
    """Per file: row count and latest time, without the severity breakdown."""
    return (with_file(rows).groupBy("file")
            .agg(F.count(F.lit(1)).alias("total"), F.max("ts").alias("latest")))


def file_order() -> list[Column]:
    """Most recent failure first, then most rows, then file name."""
    return [F.col("latest").desc(), F.col("total").desc(), F.col("file").asc()]


def rank_files(per_file: DataFrame, k: int = 10) -> DataFrame:
    return top_k(per_file, file_order(), k)


def sample_messages(rows: DataFrame, k: int = 5, width: int = FILE_SAMPLE_WIDTH) -> DataFrame:
    """Per file, its first ``k`` distinct non-null messages in code-point order.

    Output: ``file, pos, message`` with long messages cut to ``width`` plus '...'.
    """
    distinct = with_file(rows).filter(F.col("message").isNotNull()).select("file", "message").distinct()
    w = Window.partitionBy("file").orderBy(F.col("message").asc())
    ranked = distinct.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k)
    return ranked.select("file", F.col("pos").cast("int"), tx.preview("message", width).alias("message"))


def joined_samples(samples: DataFrame) -> DataFrame:
    """Per file, its samples joined with LF in position order (at most k per file)."""
    return samples.groupBy("file").agg(
        F.concat_ws("\n", F.transform(F.array_sort(F.collect_list(F.struct("pos", "message"))),
                                      lambda x: x["message"])).alias("samples"))


def _per_message(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One pre-aggregate per ``keys`` + message (row count and latest time).

    Every part of a file report (totals, severities, latest, samples) derives
    from it, and all of them share its one shuffle, which Spark reuses; so
    the source rows are scanned, or the raw files parsed, once.
    """
    return (with_file(rows).groupBy(*keys, "message")
            .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts")))


def _samples_from(pre: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    # The ranked side has at most a handful of rows, so broadcasting it is bounded.
    chosen = pre.join(F.broadcast(ranked.select("file")), "file", "left_semi")
    return joined_samples(sample_messages(chosen.select("file", "message"), k))


def top_files(occ: DataFrame, as_of, range_name: str = "last_week", k: int = 10,
              samples: int = 5) -> DataFrame:
    """The ``k`` files that failed most recently, with counts, severities and samples."""
    rows = within_range(occ, as_of, range_name)
    ranked = rank_files(file_rollup(rows.select("file", "severity", "ts")), k)
    # Messages are read for the ranked files only.
    sampled = _samples_from(rows, ranked, samples)
    return (ranked.join(F.broadcast(sampled), "file", "left")
            .select("rank", "file", "total", "by_severity", "latest",
                    F.coalesce("samples", F.lit("")).alias("samples")))


def recent_failing_files(records: DataFrame, as_of, range_name: str = "last_week", k: int = 10,
                         samples: int = 5, materialize: bool = True) -> DataFrame:
    """Top files by latest failure from parsed records: rank, file, cnt, latest, samples.

    When the records are parsed from raw files (costly), ``materialize``
    checkpoints the per-message pre-aggregate, one row per file and message,
    so the files are read and parsed once for both ranking and samples.
    """
    rows = within_range(records, as_of, range_name).select("file", "ts", "message")
    pre = _per_message(rows, ["file"])
    if materialize:
        shared_dir(pre.sparkSession)
        pre = pre.checkpoint(eager=True)
    per_file = pre.groupBy("file").agg(F.sum("n").cast("long").alias("total"), F.max("ts").alias("latest"))
    ranked = rank_files(per_file, k)
    sampled = _samples_from(pre, ranked, samples)
    return (ranked.join(F.broadcast(sampled), "file", "left")
            .select("rank", "file", F.col("total").alias("cnt"), "latest",
                    F.coalesce("samples", F.lit("")).alias("samples")))


def file_chart(occ: DataFrame, as_of, range_name: str = "last_week", k: int = 5) -> DataFrame:
    """Chart rows of the top ``k`` files: one per full path, labelled by base name."""
    rows = within_range(occ, as_of, range_name).select("file", "ts")
    ranked = rank_files(file_counts(rows), k)
    return ranked.select("rank", "file", tx.base_name("file").alias("label"), "total")


def critical_errors(occ: DataFrame, as_of, range_name: str = "last_week", k: int = 5,
                    severities: list[str] = CRITICAL_SEVERITIES) -> DataFrame:
    """The ``k`` newest rows of the critical severities in the range."""
    rows = within_range(occ, as_of, range_name).filter(F.col("severity").isin(severities))
    ranked = top_k(rows.select("id", "severity", "message", "file", "ts", "code"),
                   [F.col("ts").desc(), F.col("id").desc()], k)
    return ranked.select("rank", "id", "severity", tx.preview("message", CRITICAL_PREVIEW).alias("message"),
                         "file", "ts", "code")


def severity_distribution(occ: DataFrame, as_of, range_name: str = "last_month") -> DataFrame:
    return (within_range(occ, as_of, range_name).groupBy("severity")
            .agg(F.count(F.lit(1)).alias("cnt")))


def severity_totals(occ: DataFrame) -> DataFrame:
    return occ.groupBy("severity").agg(F.count(F.lit(1)).alias("cnt"))


def overview(occ: DataFrame) -> DataFrame:
    """All-time totals in one row; zeros on an empty table."""
    return occ.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("analyzed")).alias("analyzed"),
        F.count_if(~F.col("analyzed")).alias("unanalyzed"),
        F.count_distinct(tx.nonblank("file")).alias("files"),
        F.count_distinct(tx.nonblank("code")).alias("codes"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
               for c in ["total", "analyzed", "unanalyzed", "files", "codes"]])


def overview_approx(occ: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The overview with HyperLogLog++ distinct counts, for very large tables."""
    return occ.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("analyzed")).alias("analyzed"),
        F.count_if(~F.col("analyzed")).alias("unanalyzed"),
        F.approx_count_distinct(tx.nonblank("file"), rsd).alias("files_approx"),
        F.approx_count_distinct(tx.nonblank("code"), rsd).alias("codes_approx"),
    ).select(F.col("total").cast("long"), F.coalesce("analyzed", F.lit(0)).cast("long").alias("analyzed"),
             F.coalesce("unanalyzed", F.lit(0)).cast("long").alias("unanalyzed"),
             F.col("files_approx").cast("double"), F.col("codes_approx").cast("double"))


# ---- activity over time -----------------------------------------------------

def _on_date(occ: DataFrame, day_start: Column, day_end: Column) -> DataFrame:
    return occ.filter((F.col("ts") >= day_start) & (F.col("ts") < day_end))


def calendar_day(occ: DataFrame, as_of, days_back: int = 0) -> DataFrame:
    """Rows on the calendar date of ``as_of`` (minus ``days_back`` days)."""
    d = tm.as_of_datetime(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    import datetime as _dt
    start = d - _dt.timedelta(days=days_back)
    return _on_date(occ, tm.ntz(start), tm.ntz(start + _dt.timedelta(days=1)))


def _with_total(counts: DataFrame, key: str, total_col: str) -> DataFrame:
    # The window is partitioned by the bucket key; each bucket holds at most
    # one row per severity.
    w = Window.partitionBy(key)
    return counts.withColumn(total_col, F.sum("cnt").over(w).cast("long"))


def hourly_by_severity(occ: DataFrame, as_of, days_back: int = 0) -> DataFrame:
    rows = calendar_day(occ, as_of, days_back)
    counts = rows.groupBy(F.hour("ts").alias("hour"), "severity").agg(F.count(F.lit(1)).alias("cnt"))
    return _with_total(counts, "hour", "hour_total")


def daily_by_severity(occ: DataFrame, as_of, days: int = 7) -> DataFrame:
    rows = occ.filter(F.col("ts") >= tm.ntz_minus(as_of, days=days))
    counts = rows.groupBy(F.to_date("ts").alias("day"), "severity").agg(F.count(F.lit(1)).alias("cnt"))
    return _with_total(counts, "day", "day_total")


def weekly_by_severity(occ: DataFrame, as_of, days: int = 84) -> DataFrame:
    rows = occ.filter(F.col("ts") >= tm.ntz_minus(as_of, days=days))
    counts = rows.groupBy(tm.week_key("ts").alias("week"), "severity").agg(F.count(F.lit(1)).alias("cnt"))
    return _with_total(counts, "week", "week_total")


def hourly_series(occ: DataFrame, as_of, days_back: int = 0) -> DataFrame:
    """Exactly 24 zero-filled buckets '00:00' to '23:00'."""
    spark = occ.sparkSession
    counts = (calendar_day(occ, as_of, days_back).groupBy(F.hour("ts").alias("h"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("h"))
    return (hours.join(F.broadcast(counts), "h", "left")
            .select(F.concat(F.lpad(F.col("h").cast("string"), 2, "0"), F.lit(":00")).alias("bucket"),
                    F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt")))


def daily_series(occ: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The ``days`` dates ending on the date of ``as_of``, zero-filled, plus any
    other date the rolling filter reaches (the partial first day, future days)."""
    spark = occ.sparkSession
    counts = (occ.filter(F.col("ts") >= tm.ntz_minus(as_of, days=days))
              .groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("cnt")))
    end = tm.as_of_datetime(as_of).date()
    import datetime as _dt
    start = end - _dt.timedelta(days=days - 1)
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return (dates.join(counts, "day", "full_outer")
            .select("day", F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt")))


def weekly_series(occ: DataFrame, as_of, days: int = 84) -> DataFrame:
    return (occ.filter(F.col("ts") >= tm.ntz_minus(as_of, days=days))
            .groupBy(tm.week_key("ts").alias("week")).agg(F.count(F.lit(1)).alias("cnt")))


def label_recency(occ: DataFrame, as_of) -> DataFrame:
    """Per file: latest failure and a human 'N days/hours/minutes ago' label."""
    per_file = with_file(occ).groupBy("file").agg(F.max("ts").alias("latest"))
    return per_file.select("file", "latest", tm.recency_label("latest", as_of).alias("label"))


# ---- the statistics page ----------------------------------------------------

def activity(occ: DataFrame, as_of, range_name: str = "last_week") -> DataFrame:
    """Activity at the range's grain as ``(bucket, cnt)``."""
    grain, span = tm.ACTIVITY_SPANS.get(range_name, tm.ACTIVITY_SPANS["last_week"])
    if grain == "hour":
        return hourly_series(occ, as_of, days_back=span)
    if grain == "day":
        return daily_series(occ, as_of, days=span).select(F.col("day").cast("string").alias("bucket"), "cnt")
    return weekly_series(occ, as_of, days=span).withColumnRenamed("week", "bucket")


def statistics(occ: DataFrame, as_of, range_name: str = "last_week") -> dict[str, DataFrame]:
    """The statistics page: one DataFrame per section.

    The sections share one narrow projection of ``occurrences``; callers that
    evaluate several sections may persist it first.
    """
    narrow = occ.select("id", "ts", "severity", "message", "file", "code", "analyzed")
    return {
        "overview": overview(narrow),
        "activity": activity(narrow, as_of, range_name),
        "top_files": top_files(narrow, as_of, range_name),
        "file_chart": file_chart(narrow, as_of, range_name),
        "severity_distribution": severity_distribution(narrow, as_of, range_name),
        "critical_errors": critical_errors(narrow, as_of, range_name),
    }


def statistics_report(occ: DataFrame, as_of, range_name: str = "last_week") -> DataFrame:
    """The statistics page flattened to ``(section, key, cnt, detail)`` rows."""
    s = statistics(occ, as_of, range_name)
    ov = s["overview"]
    overview_rows = ov.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("key"), F.col(c).alias("cnt")) for c in ov.columns])).alias("kv")
    ).select(F.lit("overview").alias("section"), "kv.key", "kv.cnt", F.lit(None).cast("string").alias("detail"))
    parts = [
        overview_rows,
        s["activity"].select(F.lit("activity").alias("section"), F.col("bucket").alias("key"), "cnt",
                             F.lit(None).cast("string").alias("detail")),
        s["top_files"].select(F.lit("top_files").alias("section"),
                              F.format_string("%02d %s", "rank", "file").alias("key"),
                              F.col("total").alias("cnt"), F.col("samples").alias("detail")),
        s["file_chart"].select(F.lit("file_chart").alias("section"),
                               F.format_string("%02d %s", "rank", "file").alias("key"),
                               F.col("total").alias("cnt"), F.col("label").alias("detail")),
        s["severity_distribution"].select(F.lit("severity_distribution").alias("section"),
                                          F.col("severity").alias("key"), "cnt",
                                          F.lit(None).cast("string").alias("detail")),
        s["critical_errors"].select(F.lit("critical_errors").alias("section"),
                                    F.format_string("%02d %d", "rank", "id").alias("key"),
                                    F.lit(1).cast("long").alias("cnt"), F.col("message").alias("detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
