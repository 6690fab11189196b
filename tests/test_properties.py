"""Properties that hold whatever the data: pages, series, repeated imports,
retention."""

import tempfile

from pyspark.sql import functions as F

from errlens.functions.times import ntz, ntz_minus
from errlens.operators import browse, stats
from errlens.sources.tables import Tables

from .conftest import tables

AS_OF = "2026-01-14 12:00:00"


def test_pages_partition_the_filtered_rows(spark):
    t = Tables(spark, tables("sf0.01"))
    rows = browse.list_filters(t.occurrences, t.error_types, severity="error", analyzed=False)
    total = browse.count_occurrences(t.occurrences, t.error_types, severity="error", analyzed=False).first()["cnt"]
    narrow = rows.select("id", "ts", "file", "severity", "message", "line", "code")
    seen = []
    offset = 0
    while True:
        page = [r["id"] for r in browse.page_occurrences(narrow, "ts", "DESC", offset, 500).orderBy("rank").collect()]
        if not page:
            break
        seen += page
        offset += 500
    assert len(seen) == len(set(seen)) == total
    ordered = [r["id"] for r in narrow.orderBy(F.col("ts").desc(), F.col("id").desc()).collect()]
    assert seen == ordered


def test_series_sum_to_the_rows_in_range(spark):
    occ = Tables(spark, tables("sf0.01")).occurrences
    day = occ.filter((F.col("ts") >= ntz("2026-01-14 00:00:00")) & (F.col("ts") < ntz("2026-01-15 00:00:00")))
    assert stats.hourly_series(occ, AS_OF).agg(F.sum("cnt")).first()[0] == day.count()
    recent = occ.filter(F.col("ts") >= ntz_minus(AS_OF, days=7)).count()
    assert stats.daily_series(occ, AS_OF, 7).agg(F.sum("cnt")).first()[0] == recent
    weeks = occ.filter(F.col("ts") >= ntz_minus(AS_OF, days=84)).count()
    assert stats.weekly_series(occ, AS_OF, 84).agg(F.sum("cnt")).first()[0] == weeks
    by_sev = stats.daily_by_severity(occ, AS_OF, 7)
    assert by_sev.agg(F.sum("cnt")).first()[0] == recent
    assert by_sev.filter(F.col("day_total") < F.col("cnt")).count() == 0


def test_named_ranges_nest_and_unknown_means_a_week(spark):
    occ = Tables(spark, tables("sf0.01")).occurrences
    names = ["today", "yesterday", "last_week", "last_month", "last_3_months"]
    counts = [stats.within_range(occ, AS_OF, n).count() for n in names]
    assert counts == sorted(counts)
    assert stats.within_range(occ, AS_OF, "no_such_range").count() == counts[2]


def test_statistics_activity_matches_each_range(spark):
    occ = Tables(spark, tables("sf0.01")).occurrences
    spans = {"today": ("2026-01-14 00:00:00", "2026-01-15 00:00:00"),
             "yesterday": ("2026-01-13 00:00:00", "2026-01-14 00:00:00")}
    for name, (lo, hi) in spans.items():
        act = stats.statistics(occ, AS_OF, name)["activity"]
        assert act.count() == 24
        want = occ.filter((F.col("ts") >= ntz(lo)) & (F.col("ts") < ntz(hi))).count()
        assert act.agg(F.sum("cnt")).first()[0] == want
    for name, days in [("last_week", 7), ("last_month", 30), ("last_3_months", 84)]:
        act = stats.statistics(occ, AS_OF, name)["activity"]
        want = occ.filter(F.col("ts") >= ntz_minus(AS_OF, days=days)).count()
        assert act.agg(F.sum("cnt")).first()[0] == want
    report = stats.statistics_report(occ, AS_OF, "last_month")
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections == {"overview", "activity", "top_files", "file_chart", "severity_distribution", "critical_errors"}
