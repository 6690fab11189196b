"""Incremental import of error files: outcomes, records, ids, types and ledger.

The import walks qualifying files newest first (ties by base name) and gives
each the first outcome that holds:

=========== ====================================================== ==========
outcome     condition                                              counted as
=========== ====================================================== ==========
error       mtime or content is null                                errors
deferred    comes after the file that reached the import limit     nothing
tracked     the ledger has this path and identity, read in full    skipped
known_code  the code is stored, or imported earlier in this walk   skipped
empty       content is empty or exactly '0'                        nothing
expired     mtime is older than the retention period               nothing
imported    otherwise                                              imported
=========== ====================================================== ==========

The walk is order-dependent but needs no loop: per code, the first candidate
(not tracked, not stored, not empty, not expired) in walk order is the only
file that can be imported, and later files of that code are known codes. The
``limit``-th winner in walk order is the cutoff; everything after it is
deferred. Winners come from an aggregation (partial aggregation absorbs a hot
code); the cutoff from per-day counts of the winners and a top-k within the
one day that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from errlens.functions import text as tx
from errlens.functions.times import ntz, ntz_minus
from errlens.operators import extract as ex
from errlens.operators.ranking import global_rank, nth_row, ntz_literal, prefix_count, top_k
from errlens.session import shared_dir
from errlens.schemas import ERROR_TYPE_COLUMNS, LEDGER_COLUMNS, OCCURRENCE_COLUMNS

DEFAULT_RETENTION_DAYS = 30
DEFAULT_IMPORT_LIMIT = 1000
DEFAULT_MAX_ROWS = 10000

# Stored widths in characters.
WIDTHS = {"message": 2000, "file": 500, "context": 1000, "code": 50}

LEDGER_OUTCOMES = ["known_code", "empty", "expired", "imported"]


def walk_key() -> Column:
    """Ascending sort key of the walk: newest mtime first, then base name, then
    path (unique, so the order is total); ``mtime`` rides along for bucketing."""
    newest_first = -F.unix_micros(F.col("mtime").cast("timestamp"))
    return F.struct(newest_first.alias("k1"), F.col("base").alias("k2"), F.col("path").alias("k3"),
                    F.col("mtime").alias("mtime"))


def walk_order() -> list[Column]:
    return [F.col("_walk").asc()]


def qualifying_files(raw: DataFrame) -> DataFrame:
    """Qualifying files with code, base name and identity."""
    return (raw.filter(ex.qualifies("path"))
            .withColumn("base", tx.base_name("path"))
            .withColumn("code", ex.code_of("path"))
            .withColumn("identity", ex.file_identity("file_id", "mtime")))


def unseen_files(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Qualifying files the ledger does not mark as read in full."""
    files = qualifying_files(raw)
    seen = ledger.select(F.col("path").alias("_lp"), F.col("file_id").alias("_lid"),
                         F.col("last_offset").alias("_off"))
    cond = (files["path"] == seen["_lp"]) & (files["identity"] == seen["_lid"]) & (seen["_off"] >= files["length"])
    return files.join(seen, cond, "left_anti")


def ledger_drift(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """State of every ledger row against the files present now.

    ``vanished``: no file has the path; ``rotated``: the file's identity
    changed; ``grown``/``shrunk``: same identity, size above/below the offset
    read; ``unchanged`` otherwise. Files never looked at are not listed.
    """
    files = raw.select("path", ex.file_identity("file_id", "mtime").alias("identity"), "length")
    j = ledger.join(files, "path", "left")
    state = (F.when(F.col("identity").isNull() & F.col("length").isNull(), F.lit("vanished"))
             .when(F.col("identity") != F.col("file_id"), F.lit("rotated"))
             .when(F.col("length") > F.col("last_offset"), F.lit("grown"))
             .when(F.col("length") < F.col("last_offset"), F.lit("shrunk"))
             .otherwise(F.lit("unchanged")))
    return j.select("path", "file_id", F.col("identity").alias("current_id"), "last_offset",
                    F.col("length").alias("current_length"), state.alias("state"))


def stored_codes(occ: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Distinct stored codes, optionally only those that ``among`` (a frame
    with a ``code`` column) asks about.

    With ``among``, the fact table is semi-joined with the (usually small)
    set of asked codes, which Spark broadcasts when its measured size allows,
    so the fact table is filtered where it is read instead of shuffled whole.
    """
    codes = occ.select("code").filter(F.col("code").isNotNull())
    if among is not None:
        codes = codes.join(among.select("code").distinct(), "code", "left_semi")
    return codes.distinct()


def without_text(raw: DataFrame) -> DataFrame:
    """Paths of files that can't be read (``_no_content``) or hold nothing (``_empty``).

    The filter reaches the Parquet scan, which reads contents only where some are
    missing or a file is at most one byte long.
    """
    few = raw.filter(F.col("content").isNull() | (F.col("length") <= 1))
    return few.groupBy("path").agg(F.bool_or(F.col("content").isNull()).alias("_no_content"),
                                   F.bool_or(F.coalesce(ex.is_empty_content("content"), F.lit(False))).alias("_empty"))


def _flags(raw: DataFrame, ledger: DataFrame, occ: DataFrame, as_of, retention_days: int) -> DataFrame:
    files = (qualifying_files(raw).select("path", "base", "code", "mtime", "length", "identity")
             .join(without_text(raw), "path", "left").withColumn("_no_content", F.coalesce("_no_content", F.lit(False))))
    led = ledger.select("path", F.col("file_id").alias("_lid"), F.col("last_offset").alias("_off"))
    known = stored_codes(occ, files).withColumn("_stored", F.lit(True))
    f = (files.join(led, "path", "left")
         .join(known, "code", "left")
         .withColumn("_error", F.col("mtime").isNull() | F.col("_no_content"))
         .withColumn("_tracked", F.coalesce((F.col("_lid") == F.col("identity")) & (F.col("_off") >= F.col("length")),
                                            F.lit(False)))
         .withColumn("_stored", F.coalesce("_stored", F.lit(False)))
         .withColumn("_empty", F.coalesce("_empty", F.lit(False))))
    if retention_days:
        f = f.withColumn("_expired", F.col("mtime") < ntz_minus(as_of, days=retention_days))
    else:
        f = f.withColumn("_expired", F.lit(False))
    f = f.withColumn("_walk", F.when(~F.col("_error"), walk_key()))
    return f.withColumn("_candidate", ~F.col("_error") & ~F.col("_tracked") & ~F.col("_stored")
                        & ~F.col("_empty") & ~F.col("_expired"))


def import_outcomes(raw: DataFrame, ledger: DataFrame, occ: DataFrame, as_of,
                    retention_days: int = DEFAULT_RETENTION_DAYS,
                    limit: int | None = DEFAULT_IMPORT_LIMIT, with_rank: bool = False,
                    materialize: bool = True, keep_walk: bool = False) -> DataFrame:
    """Per qualifying file: ``path, code, outcome`` (and ``rank`` in the walk).

    Also carries ``mtime``, ``length``, ``identity`` and ``base`` for the ledger
    and the records.
    """
    f = _flags(raw, ledger, occ, as_of, retention_days)
    if materialize:
        # The flags are read three times: for winners, cutoff and outcomes.
        shared_dir(f.sparkSession)
        f = f.checkpoint(eager=True)
    winners = (f.filter("_candidate").groupBy("code")
               .agg(F.min("_walk").alias("_winner")))
    f = f.join(winners, "code", "left")
    if limit is None:
        deferred = F.lit(False)
    elif limit <= 0:
        deferred = ~F.col("_error")
    else:
        # The limit-th winner in walk order (newest mtime first).
        nth = nth_row(winners.select("_winner", F.col("_winner.mtime").alias("mtime")), "mtime",
                      [F.col("_winner").asc()], limit)
        if nth is None:
            deferred = F.lit(False)
        else:
            w = nth["_winner"]
            cut = F.struct(F.lit(w["k1"]).alias("k1"), F.lit(w["k2"]).alias("k2"), F.lit(w["k3"]).alias("k3"))
            walk = F.struct(F.col("_walk.k1"), F.col("_walk.k2"), F.col("_walk.k3"))
            deferred = ~F.col("_error") & F.coalesce(walk > cut, F.lit(False))
    earlier_import = F.col("_winner").isNotNull() & (F.col("_winner") < F.col("_walk"))
    outcome = (F.when(F.col("_error"), F.lit("error"))
               .when(deferred, F.lit("deferred"))
               .when(F.col("_tracked"), F.lit("tracked"))
               .when(F.col("_stored") | earlier_import, F.lit("known_code"))
               .when(F.col("_empty"), F.lit("empty"))
               .when(F.col("_expired"), F.lit("expired"))
               .otherwise(F.lit("imported")))
    out = f.select("path", "code", outcome.alias("outcome"), "mtime", "length", "identity", "base", "_walk")
    if with_rank:
        walked = global_rank(out.filter(F.col("_walk").isNotNull()), walk_order(), "rank")
        errors = out.filter(F.col("_walk").isNull()).withColumn("rank", F.lit(None).cast("long"))
        out = walked.unionByName(errors)
    return out if keep_walk else out.drop("_walk")


def backfill_outcomes(raw: DataFrame, occ: DataFrame, as_of, retention_days: int = DEFAULT_RETENTION_DAYS,
                      limit: int = DEFAULT_IMPORT_LIMIT) -> DataFrame:
    """Final outcome and settling run of every qualifying file when limited
    runs repeat, from an empty ledger, until one imports nothing.

    No run needs to be executed. Each run imports the next ``limit`` winners in
    walk order and settles every file up to its cutoff, so a file settles in
    run ``w // limit + 1``, where ``w`` counts the winners strictly before it,
    with the outcome it has in one unlimited walk. Files with a null time or
    content are errors in every run, so they settle in the last run: one past
    the last run that imports.
    """
    empty_ledger = raw.sparkSession.createDataFrame([], "path STRING, file_id STRING, last_offset BIGINT")
    walked = import_outcomes(raw, empty_ledger, occ, as_of, retention_days, limit=None, keep_walk=True)
    winners = walked.filter(F.col("outcome") == "imported").count()
    last_run = -(-winners // limit) + 1
    ok = walked.filter(F.col("_walk").isNotNull()).withColumn("_win", F.col("outcome") == "imported")
    counted = prefix_count(ok, walk_order(), "_win", "_before")
    settled = counted.withColumn("runs", (F.floor(F.col("_before") / limit) + 1).cast("int"))
    errors = walked.filter(F.col("_walk").isNull()).withColumn("runs", F.lit(last_run).cast("int"))
    cols = ["path", "code", "outcome", "runs", "mtime", "length", "identity", "base"]
    return settled.select(*cols).unionByName(errors.select(*cols))


def import_report(outcomes: DataFrame, limit: int | None = DEFAULT_IMPORT_LIMIT) -> DataFrame:
    """One row of run counters from the per-file outcomes."""
    o = F.col("outcome")
    counts = outcomes.agg(
        F.count_if(o == "imported").alias("imported"),
        F.count_if(o.isin("tracked", "known_code")).alias("skipped"),
        F.count_if(o == "error").alias("errors"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["imported", "skipped", "errors"]])
    reached = (F.col("imported") >= F.lit(limit)) if limit is not None else F.lit(False)
    return counts.select("imported", "skipped", "errors",
                         (F.col("imported") + F.col("skipped")).alias("total_processed"),
                         (F.col("errors") == 0).alias("success"),
                         reached.alias("limit_reached"))


def cap_import(raw: DataFrame, limit: int = DEFAULT_IMPORT_LIMIT) -> DataFrame:
    """The newest ``limit`` importable files (non-null mtime and content), ranked.

    The ``limit``-th file in walk order is found first; the files up to it are
    a filter, and only those (at most ``limit``) are ranked.
    """
    files = (qualifying_files(raw).filter(F.col("mtime").isNotNull() & F.col("content").isNotNull())
             .select("path", "base", "mtime").withColumn("_walk", walk_key()))
    nth = nth_row(files, "mtime", [F.col("_walk").asc()], limit)
    if nth is not None:
        w = nth["_walk"]
        cut = F.struct(F.lit(w["k1"]).alias("k1"), F.lit(w["k2"]).alias("k2"), F.lit(w["k3"]).alias("k3"))
        files = files.filter(F.struct(F.col("_walk.k1"), F.col("_walk.k2"), F.col("_walk.k3")) <= cut)
    return top_k(files, ex.import_order(), limit).select("path", "rank")


def drop_known_codes(records: DataFrame, occ: DataFrame) -> DataFrame:
    """Records whose code is not stored, one per code: the first in import order.

    One aggregation picks each code's first record (``min_by`` on the walk
    key), so the records are read once and a hot code is absorbed map-side.
    """
    fresh = records.join(stored_codes(occ, records), "code", "left_anti")
    others = [c for c in fresh.columns if c != "code"]
    firsts = fresh.groupBy("code").agg(F.min_by(F.struct(*others), walk_key()).alias("_r"))
    return firsts.select("code", *[F.col(f"_r.{c}").alias(c) for c in others]).select(*fresh.columns)


def imported_records(raw: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Parsed records of the files whose outcome is 'imported'.

    ``outcomes`` should be a written table: its oldest imported time is read
    first, so that the scan of the contents skips what is older.
    """
    chosen = outcomes.filter(F.col("outcome") == "imported")
    oldest = chosen.agg(F.min("mtime")).first()[0]
    recent = raw.filter(F.col("mtime") >= ntz_literal(oldest)) if oldest else raw.limit(0)
    return ex.parse_error_files(recent.join(chosen.select("path"), "path", "left_semi"))


def new_ids(df: DataFrame, occ: DataFrame | None = None, id_base: int | None = None) -> DataFrame:
    """Give each row an id above every stored id (``occ``) or above ``id_base``.

    ``monotonically_increasing_id`` is unique across partitions and repeats
    its values when a task is retried on the same input.
    """
    if id_base is None:
        top = occ.agg(F.max("id").alias("m")).first()["m"]
        id_base = top or 0
    return df.withColumn("id", F.lit(id_base + 1).cast("long") + F.monotonically_increasing_id())


def to_occurrences(records: DataFrame, occ: DataFrame | None, as_of, context: str = ex.FILE_CONTEXT,
                   id_base: int | None = None) -> DataFrame:
    """New occurrence rows from records: ids, widths, flags and import time.

    Ids lie above every id of ``occ`` (or above ``id_base``). The code is kept
    whole so that known-code checks match it exactly.
    """
    r = new_ids(records, occ, id_base)
    cols = {
        "id": F.col("id"),
        "ts": F.col("ts"),
        "severity": F.col("severity"),
        "message": tx.limit_width("message", WIDTHS["message"]),
        "file": tx.limit_width("file", WIDTHS["file"]),
        "line": F.col("line"),
        "code": F.col("code") if "code" in records.columns else F.lit(None).cast("string"),
        "user_id": F.lit(None).cast("long"),
        "session_id": F.lit(None).cast("string"),
        "ip_address": F.lit(None).cast("string"),
        "user_agent_hash": F.lit(None).cast("string"),
        "context": tx.limit_width(F.lit(context) if "context" not in records.columns else F.col("context"),
                                  WIDTHS["context"]),
        "analyzed": F.lit(False),
        "created_at": ntz(as_of),
        "fingerprint": F.col("fingerprint") if "fingerprint" in records.columns else F.lit(None).cast("string"),
    }
    return r.select(*[cols[c].alias(c) for c in OCCURRENCE_COLUMNS])


def append_occurrences(occ: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """The whole new occurrence table: stored rows plus the new ones."""
    return occ.select(*OCCURRENCE_COLUMNS).unionByName(to_occurrences(records, occ, as_of))


def merge_error_types(types: DataFrame, records: DataFrame) -> DataFrame:
    """Fold records into the error types.

    Known fingerprints add their record count and widen first and last seen;
    new ones take stack, file and line from their first record in import order.
    Triage state is kept.
    """
    rec = records.filter(F.col("fingerprint").isNotNull())
    agg = rec.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ts").alias("_min"),
        F.max("ts").alias("_max"),
        F.min_by(F.struct("stack", "file", "line"), walk_key()).alias("_first"),
    )
    t = types.select(*ERROR_TYPE_COLUMNS).withColumn("_known", F.lit(True))
    j = t.join(agg, "fingerprint", "full_outer")
    known = F.coalesce(F.col("_known"), F.lit(False))
    n = F.coalesce(F.col("_n"), F.lit(0))

    def pick(stored, new):
        return F.when(known, stored).otherwise(new)

    cols = {
        "fingerprint": F.col("fingerprint"),
        "stack": pick(F.col("stack"), F.col("_first.stack")),
        "file": pick(F.col("file"), tx.limit_path_width(F.col("_first.file"), WIDTHS["file"])),
        "line": pick(F.col("line"), F.col("_first.line")),
        "severity": pick(F.col("severity"), F.lit(ex.FILE_SEVERITY)),
        "first_seen": pick(F.least("first_seen", "_min"), F.col("_min")),
        "last_seen": pick(F.greatest("last_seen", "_max"), F.col("_max")),
        "occurrence_count": pick(F.col("occurrence_count") + n, n).cast("long"),
        "ignored": pick(F.col("ignored"), F.lit(False)),
        "ignored_at": pick(F.col("ignored_at"), F.lit(None).cast("timestamp_ntz")),
        "ignored_by": pick(F.col("ignored_by"), F.lit(None).cast("long")),
        "note": pick(F.col("note"), F.lit(None).cast("string")),
    }
    return j.select(*[cols[c].alias(c) for c in ERROR_TYPE_COLUMNS])


def error_types_by_run(types: DataFrame, records: DataFrame) -> DataFrame:
    """The error types as each of several runs leaves them, from records with their ``run``.

    Run 0 holds the stored types, every later run the types it changed; the
    types after run ``r`` are, per fingerprint, the row of the latest run up to ``r``.
    """
    per_run = records.groupBy("fingerprint", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("low"), F.max("ts").alias("high"))
    so_far = Window.partitionBy("fingerprint").orderBy("run")
    grown = per_run.select("fingerprint", "run", F.sum("n").over(so_far).alias("_n"),
                           F.min("low").over(so_far).alias("_low"), F.max("high").over(so_far).alias("_high"))
    stored = types.select("fingerprint", F.col("occurrence_count").alias("_stored"),
                          F.col("first_seen").alias("_first"), F.col("last_seen").alias("_last"))
    changed = (merge_error_types(types, records).join(grown, "fingerprint").join(stored, "fingerprint", "left")
               .withColumns({"occurrence_count": F.coalesce("_stored", F.lit(0)) + F.col("_n"),
                             "first_seen": F.least("_first", "_low"), "last_seen": F.greatest("_last", "_high")}))
    before = types.select(*ERROR_TYPE_COLUMNS, F.lit(0).alias("run"))
    return before.unionByName(changed.select(*ERROR_TYPE_COLUMNS, "run"))


def update_ledger(ledger: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    """Upsert identity, full size and check time of the files the run looked at."""
    ups = (outcomes.filter(F.col("outcome").isin(LEDGER_OUTCOMES))
           .select("path", F.col("identity").alias("file_id"), F.col("length").alias("last_offset"),
                   ntz(as_of).alias("last_check")))
    kept = ledger.select(*LEDGER_COLUMNS).join(ups.select("path"), "path", "left_anti")
    return kept.unionByName(ups)
