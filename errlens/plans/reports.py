"""Report runs over a tables folder: statistics, file reports, activity.

Each function takes ``(spark, tables_dir)`` plus keyword parameters and returns
a lazy DataFrame; nothing is collected. ``REPORT_CLOCK`` is the evaluation
clock of the packaged runs: pass ``as_of`` to report at another time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from errlens.operators import extract, stats
from errlens.session import use_utc
from errlens.sources.tables import read_table

REPORT_CLOCK = "2026-01-14 12:00:00"


def _occ(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "occurrences")


def recent_failing_files_from_raw(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK,
                                  range_name: str = "last_week", k: int = 10) -> DataFrame:
    """Which source files failed most recently, how often and with what
    messages, computed straight from the raw error files."""
    use_utc(spark)
    records = extract.parse_error_files(read_table(spark, tables_dir, "raw_files"))
    return stats.recent_failing_files(records, as_of, range_name, k)


def top_files(spark, tables_dir, as_of=REPORT_CLOCK, range_name="last_week", k=10):
    """The files that failed most recently in the range, with counts, severities and samples."""
    return stats.top_files(_occ(spark, tables_dir), as_of, range_name, k)


def file_rollup(spark, tables_dir, as_of=REPORT_CLOCK, range_name="last_week"):
    """Per source file in the range: total, count per severity and latest time."""
    return stats.file_rollup(stats.within_range(_occ(spark, tables_dir), as_of, range_name))


def sample_messages(spark, tables_dir, as_of=REPORT_CLOCK, range_name="last_week", k=5):
    """Up to five distinct sample messages per source file in the range."""
    return stats.sample_messages(stats.within_range(_occ(spark, tables_dir), as_of, range_name), k)


def file_chart(spark, tables_dir, as_of=REPORT_CLOCK, range_name="last_week", k=5):
    """Chart rows of the most recently failing files: full path, base-name label and count."""
    return stats.file_chart(_occ(spark, tables_dir), as_of, range_name, k)


def critical_errors(spark, tables_dir, as_of=REPORT_CLOCK, range_name="last_week", k=5):
    """The five newest fatal or parse errors of the range, newest first."""
    return stats.critical_errors(_occ(spark, tables_dir), as_of, range_name, k)


def within_range(spark, tables_dir, as_of=REPORT_CLOCK, range_name="yesterday"):
    """Ids of occurrences inside a named rolling range."""
    return stats.within_range(_occ(spark, tables_dir), as_of, range_name).select("id")


def severity_distribution(spark, tables_dir, as_of=REPORT_CLOCK, range_name="last_month"):
    """Occurrences per severity within the range."""
    return stats.severity_distribution(_occ(spark, tables_dir), as_of, range_name)


def severity_totals(spark, tables_dir):
    """All-time occurrences per severity."""
    return stats.severity_totals(_occ(spark, tables_dir))


def overview(spark, tables_dir):
    """All-time totals: rows, analyzed, unanalyzed, distinct files and codes."""
    return stats.overview(_occ(spark, tables_dir))


def overview_approx(spark, tables_dir):
    """The overview with approximate distinct counts, for very large tables."""
    return stats.overview_approx(_occ(spark, tables_dir))


def hourly_by_severity(spark, tables_dir, as_of=REPORT_CLOCK):
    """Today's occurrences per clock hour and severity, with hour totals."""
    return stats.hourly_by_severity(_occ(spark, tables_dir), as_of)


def daily_by_severity(spark, tables_dir, as_of=REPORT_CLOCK, days=7):
    """Occurrences of the last days per date and severity, with day totals."""
    return stats.daily_by_severity(_occ(spark, tables_dir), as_of, days)


def weekly_by_severity(spark, tables_dir, as_of=REPORT_CLOCK, days=84):
    """Occurrences of the last weeks per Sunday-based week and severity, with week totals."""
    return stats.weekly_by_severity(_occ(spark, tables_dir), as_of, days)


def hourly_series(spark, tables_dir, as_of=REPORT_CLOCK):
    """Today's occurrences in 24 zero-filled hourly buckets."""
    return stats.hourly_series(_occ(spark, tables_dir), as_of)


def daily_series(spark, tables_dir, as_of=REPORT_CLOCK, days=7):
    """Zero-filled daily counts for the last days, plus other dates the rolling range reaches."""
    return stats.daily_series(_occ(spark, tables_dir), as_of, days)


def weekly_series(spark, tables_dir, as_of=REPORT_CLOCK, days=84):
    """Weekly counts over the last weeks, only weeks with rows."""
    return stats.weekly_series(_occ(spark, tables_dir), as_of, days)


def label_recency(spark, tables_dir, as_of=REPORT_CLOCK):
    """Per source file: latest failure and how long ago it was."""
    return stats.label_recency(_occ(spark, tables_dir), as_of)


def statistics_report(spark, tables_dir, as_of=REPORT_CLOCK, range_name="last_week"):
    """The statistics page as (section, key, cnt, detail) rows."""
    return stats.statistics_report(_occ(spark, tables_dir), as_of, range_name)
