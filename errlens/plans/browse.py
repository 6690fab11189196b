"""List, search and lookup runs over a tables folder.

Each function takes ``(spark, tables_dir)`` and keyword parameters with the
product's defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from errlens.operators import browse
from errlens.session import use_utc
from errlens.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def browse_occurrences(spark, tables_dir, severity="error", term="not found", offset=0, limit=50):
    """First page of the visible list in display form; the pager total is
    ``count_occurrences`` with the same filters."""
    t = _t(spark, tables_dir)
    page, _total = browse.browse_occurrences(t.occurrences, t.error_types, severity=severity, term=term,
                                             offset=offset, limit=limit)
    return page


def browse_total(spark, tables_dir, severity="error", term="not found"):
    """Number of rows behind the list page: visible, of the severity, matching the term."""
    t = _t(spark, tables_dir)
    _page, total = browse.browse_occurrences(t.occurrences, t.error_types, severity=severity, term=term)
    return total


def filter_occurrences(spark, tables_dir, severity="error", start="2026-01-01 00:00:00",
                       end="2026-01-10 23:59:59", analyzed=False, user_id=None):
    """Ids of occurrences matching the severity, time-range and analyzed filters."""
    t = _t(spark, tables_dir)
    return browse.filter_occurrences(t.occurrences, severity=severity, start=start, end=end,
                                     analyzed=analyzed, user_id=user_id).select("id")


def search_occurrences(spark, tables_dir, term="sqlstate[42s02]"):
    """Ids of occurrences whose message, file or code contains a term, ignoring case."""
    return browse.search_occurrences(_t(spark, tables_dir).occurrences, term).select("id")


def filter_by_code(spark, tables_dir, term="ka_1"):
    """Ids of occurrences whose code contains a term, ignoring case."""
    return browse.filter_by_code(_t(spark, tables_dir).occurrences, term).select("id")


def list_view(spark, tables_dir):
    """Display form of every occurrence for the list, with its hidden flag."""
    t = _t(spark, tables_dir)
    return browse.list_view(t.occurrences, t.error_types)


def visible_occurrences(spark, tables_dir):
    """Occurrences whose error type is not ignored, with the ignore flag."""
    t = _t(spark, tables_dir)
    return browse.visible_occurrences(t.occurrences, t.error_types).select("id", "fingerprint", "error_ignored")


def page_occurrences(spark, tables_dir, order="file", direction="ASC", offset=100, limit=50):
    """One page of occurrences in a chosen sort order."""
    occ = _t(spark, tables_dir).occurrences.select("id", "ts", "code", "severity", "message", "file", "line")
    return browse.page_occurrences(occ, order, direction, offset, limit).select("rank", "id", "file")


def page_bookmarks(spark, tables_dir, page_size=browse.PAGE_SIZE):
    """Where each page of the visible list begins and ends."""
    t = _t(spark, tables_dir)
    return browse.page_bookmarks(t.occurrences, t.error_types, page_size)


def count_occurrences(spark, tables_dir, term="database", analyzed=False):
    """Pager count: visible, unanalyzed occurrences matching the search term."""
    t = _t(spark, tables_dir)
    return browse.count_occurrences(t.occurrences, t.error_types, term=term, analyzed=analyzed)


def lookup_occurrences(spark, tables_dir):
    """Rows for the ids of the request records, with their ignore flag."""
    t = _t(spark, tables_dir)
    return browse.lookup_occurrences(t.occurrences, t.error_types, t.requests).select(
        "id", "ts", "severity", "message", "code", "error_ignored")


def with_full_content(spark, tables_dir):
    """Fullest text of every occurrence: its error file, else its type's stack, else its message."""
    t = _t(spark, tables_dir)
    return browse.with_full_content(t.occurrences, t.error_types, t.raw_files).select(
        "id", "content", "file_available", "content_bytes")


def fingerprints_for_codes(spark, tables_dir):
    """One fingerprint per incident code, for triage actions chosen by code."""
    return browse.fingerprints_for_codes(_t(spark, tables_dir).occurrences)


def label_users(spark, tables_dir):
    """Readable user label of every occurrence."""
    t = _t(spark, tables_dir)
    return browse.label_users(t.occurrences, t.app_users)


def export_rows(spark, tables_dir):
    """Every occurrence with its type's stack and ignore flag, ranked newest first, for export."""
    t = _t(spark, tables_dir)
    return browse.export_rows(t.occurrences, t.error_types)


def unanalyzed_by_type(spark, tables_dir):
    """Triage queue: unanalyzed occurrences and latest time per visible error type."""
    t = _t(spark, tables_dir)
    return browse.unanalyzed_by_type(t.occurrences, t.error_types)
