"""Column expressions for zone-less times: clocks, ranges, buckets, labels.

``as_of`` stands in for every read of the clock, so results are repeatable.
It may be a ``datetime`` or a 'yyyy-MM-dd HH:mm:ss' string.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from errlens.functions.text import col_of


def as_of_text(as_of) -> str:
    if isinstance(as_of, _dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    return str(as_of)


def as_of_datetime(as_of) -> _dt.datetime:
    if isinstance(as_of, _dt.datetime):
        return as_of
    return _dt.datetime.strptime(str(as_of), "%Y-%m-%d %H:%M:%S")


def ntz(as_of) -> Column:
    """A TIMESTAMP_NTZ literal, folded to a constant by the optimizer."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def ntz_minus(as_of, *, days: int = 0, hours: int = 0) -> Column:
    """``as_of`` minus a span, as a TIMESTAMP_NTZ literal."""
    t = as_of_datetime(as_of) - _dt.timedelta(days=days, hours=hours)
    return ntz(t)


def trunc_seconds(c) -> Column:
    """Drop fractions of a second from a TIMESTAMP_NTZ (session zone UTC)."""
    return F.date_trunc("second", col_of(c)).cast("timestamp_ntz")


def ntz_text(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp."""
    return F.date_format(col_of(c), "yyyy-MM-dd HH:mm:ss")


# Rolling spans of the file and pattern reports, in hours back from as_of.
# Unknown names fall back to the last week.
REPORT_SPAN_HOURS = {
    "today": 24,
    "yesterday": 48,
    "last_week": 7 * 24,
    "last_month": 30 * 24,
    "last_3_months": 90 * 24,
}

# Activity reports: grain and span. 'today' and 'yesterday' are calendar days
# at hourly grain; the rolling spans are in days.
ACTIVITY_SPANS = {
    "today": ("hour", 0),
    "yesterday": ("hour", 1),
    "last_week": ("day", 7),
    "last_month": ("day", 30),
    "last_3_months": ("week", 84),
}


def report_range_start(as_of, range_name: str) -> Column:
    """Lower bound of a named range for the file and pattern reports."""
    hours = REPORT_SPAN_HOURS.get(range_name, REPORT_SPAN_HOURS["last_week"])
    return ntz_minus(as_of, hours=hours)


def within_report_range(ts, as_of, range_name: str) -> Column:
    """Rolling spans include their lower bound and have no upper bound."""
    return col_of(ts) >= report_range_start(as_of, range_name)


def week_key(ts) -> Column:
    """'YYYY-Www' with weeks starting on Sunday; days before the first Sunday
    of the year are week 00 and a week splits at New Year."""
    ts = col_of(ts)
    week = F.floor((F.dayofyear(ts) + F.lit(7) - F.dayofweek(ts)) / F.lit(7)).cast("int")
    return F.concat(F.year(ts).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))


def recency_label(ts, as_of) -> Column:
    """'N days ago' once a whole day has passed, else hours, else minutes.

    The sign is ignored, so future times count forward.
    """
    secs = F.abs(F.timestamp_diff("SECOND", col_of(ts), ntz(as_of)))
    days = F.floor(secs / 86400).cast("long")
    hours = F.floor(secs / 3600).cast("long")
    minutes = F.floor(secs / 60).cast("long")
    return (F.when(days >= 1, F.format_string("%d days ago", days))
            .when(hours >= 1, F.format_string("%d hours ago", hours))
            .otherwise(F.format_string("%d minutes ago", minutes)))
