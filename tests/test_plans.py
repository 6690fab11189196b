"""Physical plans: built-in expressions only, no pairwise joins.

Request-data masking is the one place Python runs on executors (Arrow
batches); no plan may evaluate Python row by row or join without keys.
"""

import contextlib
import io
import os

import pytest

from errlens.operators import ingest
from errlens.plans import browse, extraction, loglines, maintenance, redaction, reports

from .conftest import tables

# Runners that only read (writers are covered by their own tests).
READERS = {
    "reports": (reports, ["recent_failing_files_from_raw", "top_files", "file_rollup", "sample_messages",
                          "file_chart", "critical_errors", "within_range", "severity_distribution",
                          "severity_totals", "overview", "overview_approx", "hourly_by_severity",
                          "daily_by_severity", "weekly_by_severity", "hourly_series", "daily_series",
                          "weekly_series", "label_recency", "statistics_report"]),
    "browse": (browse, ["browse_occurrences", "filter_occurrences", "search_occurrences", "filter_by_code",
                        "list_view", "visible_occurrences", "page_occurrences", "count_occurrences",
                        "lookup_occurrences", "with_full_content", "fingerprints_for_codes", "label_users",
                        "unanalyzed_by_type"]),
    "maintenance": (maintenance, ["ignore_error_types", "unignore_error_types", "mark_analyzed",
                                  "drop_orphan_types", "expire_by_age", "drop_expired", "retention_report"]),
    "extraction": (extraction, ["scan_error_files", "cap_content", "strip_request_data", "locate_source",
                                "fingerprint_errors", "parse_error_files", "unseen_files", "ledger_drift",
                                "drop_known_codes", "merge_error_types", "limit_widths", "limit_path_widths"]),
    "loglines": (loglines, ["parse_php_lines", "parse_bracket_lines", "classify_severity",
                            "normalize_timestamps"]),
    "redaction": (redaction, ["redact_text", "redact_for_sharing", "mask_request_data", "mask_values",
                              "mask_ips", "mask_sessions", "hash_user_agents", "shorten_paths",
                              "scrub_call_args", "sanitize_request_records", "occurrence_detail"]),
}
ARROW_ALLOWED = {"mask_request_data", "sanitize_request_records"}
CASES = [(m, n) for m, (_, names) in READERS.items() for n in names]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("group,name", CASES)
def test_plan_stays_in_the_engine(spark, group, name):
    module = READERS[group][0]
    plan = plan_text(getattr(module, name)(spark, tables("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in ARROW_ALLOWED:
        assert "ArrowEvalPython" not in plan


def test_time_filters_reach_the_scan(spark):
    plan = plan_text(reports.top_files(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2026-01-07T12:00)" in plan
    # Files are ranked without their messages, which a second scan reads for the ranked files.
    scans = {line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema" in line}
    assert scans == {"struct<ts:timestamp_ntz,severity:string,file:string>",
                     "struct<ts:timestamp_ntz,message:string,file:string>"}
    assert "code:string" not in plan and "user_id" not in plan


def test_ignored_types_are_the_broadcast_side(spark):
    plan = plan_text(browse.count_occurrences(spark, tables("sf0.001")))  # list filters hide ignored types
    assert "LeftAnti" in plan
    assert "ReadSchema: struct<fingerprint:string,ignored:boolean>" in plan
    assert os.path.exists(tables("sf0.001"))


def test_import_outcomes_read_contents_of_few_files(spark):
    """Contents are read only where the scan's own filter can't rule a file out."""
    read = lambda name: spark.read.parquet(f"{tables('sf0.01')}/{name}.parquet")
    found = ingest.import_outcomes(read("raw_files"), read("ledger"), read("occurrences"), "2026-01-14 12:00:00", limit=None, materialize=False)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        found.explain("formatted")
    scans = [part for part in out.getvalue().split("\n\n") if "Scan parquet" in part and "content:binary" in part]
    assert scans
    assert all("Or(IsNull(content),LessThanOrEqual(length,1))" in scan for scan in scans)
