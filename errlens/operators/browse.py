"""Listing, searching, paging and looking up occurrences.

An occurrence is hidden when its fingerprint names an ignored error type.
Hiding is an anti-join against the (few) ignored fingerprints, so the fact
table is never widened with type columns it does not need; the ignore flag is
attached with a left join on a two-column projection of ``error_types`` that
Spark broadcasts when its measured size allows (adaptive execution) and
sort-merges otherwise. The wide ``stack`` column is never part of that join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errlens.functions import text as tx
from errlens.operators import ranking
from errlens.operators.ranking import global_rank, ntz_literal, top_k
from errlens.schemas import OCCURRENCE_COLUMNS

LIST_PREVIEW = 100
PAGE_SIZE = 50

# Sortable list columns and the occurrence column behind each.
SORT_KEYS = {"time": "ts", "ts": "ts", "code": "code", "severity": "severity",
             "message": "message", "file": "file", "line": "line"}


def ignored_fingerprints(types: DataFrame) -> DataFrame:
    return types.filter(F.col("ignored")).select("fingerprint")


def with_ignore_flag(occ: DataFrame, types: DataFrame, col: str = "error_ignored") -> DataFrame:
    """Add the matched type's ignored flag; false with no match or a null fingerprint.

    Only the ignored fingerprints take part in the join, the smallest side
    that decides the flag.
    """
    flags = ignored_fingerprints(types).withColumn("_ignored", F.lit(True))
    return (occ.join(flags, "fingerprint", "left")
            .withColumn(col, F.coalesce(F.col("_ignored"), F.lit(False))).drop("_ignored"))


def hide_ignored(occ: DataFrame, types: DataFrame) -> DataFrame:
    """Occurrences whose type is not ignored; null or unknown fingerprints stay."""
    return occ.join(ignored_fingerprints(types), "fingerprint", "left_anti")


def visible_occurrences(occ: DataFrame, types: DataFrame, show_ignored: bool = False) -> DataFrame:
    flagged = with_ignore_flag(occ, types)
    return flagged if show_ignored else flagged.filter(~F.col("error_ignored"))


def filter_occurrences(occ: DataFrame, severity=None, start=None, end=None, user_id=None,
                       analyzed=None) -> DataFrame:
    """AND of the given equalities and an inclusive time range.

    Only ``None`` and ``''`` count as absent; ``0`` and ``'0'`` are real values.
    """
    from errlens.functions.times import ntz

    def given(v):
        return v is not None and v != ""

    cond = F.lit(True)
    if given(severity):
        cond = cond & (F.col("severity") == F.lit(severity))
    if given(start):
        cond = cond & (F.col("ts") >= ntz(start))
    if given(end):
        cond = cond & (F.col("ts") <= ntz(end))
    if given(user_id):
        cond = cond & (F.col("user_id") == F.lit(int(user_id)))
    if analyzed is not None and analyzed != "":
        cond = cond & (F.col("analyzed") == F.lit(bool(analyzed)))
    return occ.filter(cond)


def search_condition(term: str, cols=("message", "file", "code")) -> Column:
    cond = None
    for c in cols:
        hit = tx.contains_term(c, term)
        cond = hit if cond is None else cond | hit
    return cond


def search_occurrences(occ: DataFrame, term) -> DataFrame:
    """Rows whose message, file or code contains ``term`` ignoring case."""
    if term is None or term == "":
        return occ
    return occ.filter(search_condition(term))


def filter_by_code(occ: DataFrame, term) -> DataFrame:
    if term is None or term == "":
        return occ
    return occ.filter(tx.contains_term("code", term))


def list_filters(occ: DataFrame, types: DataFrame, hide: bool = True, severity=None, term=None,
                 code_term=None, **filters) -> DataFrame:
    rows = hide_ignored(occ, types) if hide else occ
    rows = filter_occurrences(rows, severity=severity, **filters)
    rows = search_occurrences(rows, term)
    return filter_by_code(rows, code_term)


def count_occurrences(occ: DataFrame, types: DataFrame, **filters) -> DataFrame:
    """One row, ``cnt``: rows passing the list filters (0 when none)."""
    return list_filters(occ, types, **filters).agg(F.count(F.lit(1)).cast("long").alias("cnt"))


def location(file, line) -> Column:
    file, line = tx.col_of(file), tx.col_of(line)
    return (F.when(tx.is_blank(file), F.lit("-"))
            .when(line.isNull() | (line == 0), file)
            .otherwise(F.concat(file, F.lit(":"), line.cast("string"))))


def display_columns() -> list[Column]:
    return [
        F.when(tx.is_blank("code"), F.lit("-")).otherwise(F.col("code")).alias("code"),
        F.upper("severity").alias("level"),
        F.coalesce(tx.preview("message", LIST_PREVIEW), F.lit("")).alias("message"),
        location("file", "line").alias("location"),
    ]


def list_view(occ: DataFrame, types: DataFrame) -> DataFrame:
    """Display form of every occurrence, with its hidden flag."""
    flagged = with_ignore_flag(occ, types, "hidden")
    cols = display_columns()
    return flagged.select("id", cols[0], "hidden", *cols[1:])


def sort_order(order: str = "ts", direction: str = "DESC") -> list[Column]:
    """List order: a known key (else newest first), then id descending."""
    key = SORT_KEYS.get(order)
    if key is None:
        key, direction = "ts", "DESC"
    c = F.col(key)
    first = c.desc_nulls_last() if str(direction).upper() == "DESC" else c.asc_nulls_first()
    return [first, F.col("id").desc()]


def page_occurrences(occ: DataFrame, order: str = "ts", direction: str = "DESC", offset: int = 0,
                     limit: int = PAGE_SIZE) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of the list order, ranked within the page.

    Deep pages are found by the position of every row's narrow keys, so no task
    holds more rows as the offset grows.
    """
    by = sort_order(order, direction)
    if offset + limit <= ranking.DEEP_ROW:
        return top_k(occ, by, limit, offset=offset)
    keys = {SORT_KEYS.get(order, "ts"), "id"}
    placed = global_rank(occ.select(*keys), by, "_place").filter(F.col("_place").between(offset + 1, offset + limit))
    return top_k(occ.join(placed.select("id"), "id", "left_semi").select(*occ.columns), by, limit)


def page_bookmarks(occ: DataFrame, types: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """First and last row of every page of the visible list, newest first, and the page's length."""
    ranked = global_rank(hide_ignored(occ.select("ts", "id", "fingerprint"), types).select("ts", "id"), sort_order())
    page = (F.floor((F.col("rank") - 1) / page_size) + 1).cast("long")
    ends = ranked.groupBy(page.alias("page")).agg(
        F.count("*").alias("rows"), F.max(F.struct("ts", "id")).alias("first"), F.min(F.struct("ts", "id")).alias("last"))
    return ends.select("page", "rows", F.col("first.ts").alias("first_ts"), F.col("first.id").alias("first_id"),
                       F.col("last.ts").alias("last_ts"), F.col("last.id").alias("last_id"))


def open_page(occ: DataFrame, types: DataFrame, bookmarks: DataFrame, page: int) -> DataFrame:
    """The rows of one page of the visible list: only the time range of its bookmark is read."""
    mark = bookmarks.filter(F.col("page") == page).first()
    if mark is None:
        return occ.limit(0)
    first, last = ntz_literal(mark["first_ts"]), ntz_literal(mark["last_ts"])
    place = F.struct("ts", "id")
    within = place.between(F.struct(last.alias("ts"), F.lit(mark["last_id"]).alias("id")),
                           F.struct(first.alias("ts"), F.lit(mark["first_id"]).alias("id")))
    return hide_ignored(occ.filter(F.col("ts").between(last, first) & within), types).select(*occ.columns).orderBy(*sort_order())


def browse_occurrences(occ: DataFrame, types: DataFrame, severity=None, term=None, offset: int = 0,
                       limit: int = PAGE_SIZE, order: str = "ts", direction: str = "DESC",
                       hide: bool = True) -> tuple[DataFrame, DataFrame]:
    """(page, total): one display page of the filtered list and the pager count."""
    rows = list_filters(occ, types, hide=hide, severity=severity, term=term)
    narrow = rows.select("id", "ts", "severity", "message", "file", "line", "code")
    page = page_occurrences(narrow, order, direction, offset, limit)
    cols = display_columns()
    page = page.select("rank", "id", *cols, "ts")
    total = rows.agg(F.count(F.lit(1)).cast("long").alias("cnt"))
    return page, total


def lookup_occurrences(occ: DataFrame, types: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows by id (a one-column ``id`` DataFrame) with their ignore flag, hidden or not."""
    chosen = occ.join(ids.select("id").distinct(), "id", "left_semi")
    return with_ignore_flag(chosen, types)


def fingerprints_for_codes(occ: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """One fingerprint per code: the smallest non-null one, or null."""
    rows = occ.filter(F.col("code").isNotNull())
    if codes is not None:
        rows = rows.join(codes.select("code").distinct(), "code", "left_semi")
    return rows.groupBy("code").agg(F.min("fingerprint").alias("fingerprint"))


def label_users(occ: DataFrame, users: DataFrame) -> DataFrame:
    """'Name (id)' for known users with a name, 'User id' otherwise, '-' for none."""
    named = users.select("user_id", F.col("name").alias("_name"))
    j = occ.join(named, "user_id", "left")
    uid = F.col("user_id").cast("string")
    label = (F.when(F.col("user_id").isNull() | (F.col("user_id") == 0), F.lit("-"))
             .when(F.col("_name").isNotNull(), F.concat(F.col("_name"), F.lit(" ("), uid, F.lit(")")))
             .otherwise(F.concat(F.lit("User "), uid)))
    return j.select("id", label.alias("user_label"))


def export_rows(occ: DataFrame, types: DataFrame, ids: DataFrame | None = None,
                ranked: bool = True) -> DataFrame:
    """Every occurrence column plus ``stack`` and ``error_ignored``, newest first.

    ``rank`` is the position in ts-descending, id-descending order over the
    whole export, computed without a single-task window: the ``(id, ts)`` keys
    are ranked on their own and the rank is joined back by id.
    """
    rows = occ if ids is None else occ.join(ids.select("id").distinct(), "id", "left_semi")
    if ranked:
        # Only the narrow keys are sorted and checkpointed; the rank joins back by id, the wide stack last.
        ranks = global_rank(rows.select("id", "ts"), [F.col("ts").desc(), F.col("id").desc()]).select("id", "rank")
        rows = rows.join(ranks, "id")
    t = types.select("fingerprint", "stack", F.col("ignored").alias("_ignored"))
    j = (rows.join(t, "fingerprint", "left")
         .withColumn("error_ignored", F.coalesce(F.col("_ignored"), F.lit(False)))
         .select(*OCCURRENCE_COLUMNS, "stack", "error_ignored", *(["rank"] if ranked else [])))
    return j if ranked else j.orderBy(F.col("ts").desc(), F.col("id").desc())


def unanalyzed_by_type(occ: DataFrame, types: DataFrame) -> DataFrame:
    """Triage queue: per visible type, unanalyzed rows and the latest time.

    Occurrences are aggregated per fingerprint first, so the join with the
    types sees one row per fingerprint however hot it is.
    """
    per_fp = (occ.filter(~F.col("analyzed") & F.col("fingerprint").isNotNull())
              .groupBy("fingerprint").agg(F.count(F.lit(1)).alias("cnt"), F.max("ts").alias("latest")))
    t = types.select("fingerprint", F.lit(True).alias("known"), "file", F.col("ignored").alias("_ignored"))
    return (per_fp.join(t, "fingerprint", "left")
            .filter(~F.coalesce(F.col("_ignored"), F.lit(False)))
            .select("fingerprint", "cnt", "latest", F.coalesce("known", F.lit(False)).alias("known"), "file"))


def with_full_content(occ: DataFrame, types: DataFrame, raw: DataFrame,
                      redact: Callable[[Column], Column] | None = None) -> DataFrame:
    """Attach the fullest text: the error file, else the type's stack, else the message.

    ``file_available`` is null without a code, else whether a readable file
    with that code exists; ``content_bytes`` is the UTF-8 length of content.
    The file join is keyed by code; each code keeps one file (a '.log' name
    first, then the smallest path), chosen by aggregation rather than a window.

    ``redact`` adds its result for the content as ``redacted``. A type's stack is
    redacted once, not for each of its occurrences.
    """
    from errlens.operators.extract import code_of

    readable = raw.filter(F.col("content").isNotNull())
    keys = readable.select(
        code_of("path").alias("code"),
        F.struct((~tx.base_name("path").rlike(r"(?i)\.log\z")).alias("not_log"),
                 F.col("path").alias("path")).alias("k"))
    chosen = keys.groupBy("code").agg(F.min("k").alias("k")).select("code", F.col("k.path").alias("path"))
    best = (chosen.join(readable.select("path", "content"), "path")
            .select("code", tx.decode_utf8("content").alias("_file_text")))
    stack = tx.nonblank("stack")
    st = types.select("fingerprint", stack.alias("_stack"), *([redact(stack).alias("_redacted")] if redact else []))
    j = occ.join(st, "fingerprint", "left").join(best, "code", "left")
    # The occurrence's own text, null where the stack is the fullest there is.
    own = F.coalesce(tx.nonblank("_file_text"), F.when(F.col("_stack").isNull(), tx.nonblank("message")))
    content = F.coalesce(own, "_stack")
    redacted = [F.coalesce(redact(own), "_redacted").alias("redacted")] if redact else []
    available = F.when(tx.is_blank("code"), F.lit(None).cast("boolean")).otherwise(F.col("_file_text").isNotNull())
    return j.select("id", content.alias("content"), available.alias("file_available"),
                    F.octet_length(content).cast("long").alias("content_bytes"), "code", "fingerprint", *redacted)
