"""The state of the error types: what rises, what was split, and what the stored table got wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from errlens.functions.times import ntz_minus
from errlens.operators import extract as ex
from errlens.operators.ranking import global_rank
from errlens.schemas import ERROR_TYPE_COLUMNS


def error_trends(occ: DataFrame, types: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Occurrences of each visible error type in the current period against the one before.

    The current period has no upper bound. A type is new when nothing is known
    of it from before the current period. Types are ranked by how much they rose.
    """
    start, before = ntz_minus(as_of, days=days), ntz_minus(as_of, days=2 * days)
    ignored = types.filter("ignored").select("fingerprint")
    recent = occ.filter((F.col("ts") >= before) & F.col("fingerprint").isNotNull())
    counts = recent.groupBy("fingerprint").agg(
        F.count_if(F.col("ts") >= start).alias("current_week"),
        F.count_if(F.col("ts") < start).alias("previous_week"),
        F.max_by("message", F.struct("ts", "id")).alias("message")).join(ignored, "fingerprint", "left_anti")
    # Only narrow columns of the older rows are read, and each type leaves one row of them.
    old = (occ.filter(F.col("ts") < start).select("fingerprint")
           .unionByName(types.filter((F.col("first_seen") < start) | (F.col("last_seen") < start)).select("fingerprint"))
           .filter(F.col("fingerprint").isNotNull()).distinct().withColumn("_old", F.lit(True)))
    rise = F.col("current_week") - F.col("previous_week")
    found = (counts.join(old, "fingerprint", "left").withColumns({
        "change": F.when(F.col("previous_week") > 0, rise / F.col("previous_week")),
        "is_new": F.col("_old").isNull(), "_rise": rise}))
    ranked = global_rank(found, [F.desc("_rise"), F.desc("current_week"), F.asc("fingerprint")])
    return ranked.select("fingerprint", "current_week", "previous_week", "change", "is_new", "message", "rank")


def error_incidents(occ: DataFrame, types: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Flare-ups of each visible error type: runs of occurrences at most ``gap_minutes`` apart.

    Occurrences in one stretch of the clock as long as the gap always belong together. They
    are merged first, so a type's window holds one row per stretch, however often it occurred.
    """
    gap = gap_minutes * 60_000_000
    micros = lambda time: F.unix_micros(F.col(time).cast("timestamp"))
    stretches = occ.filter(F.col("fingerprint").isNotNull()).groupBy(
        "fingerprint", (micros("ts") - F.pmod(micros("ts"), F.lit(gap))).alias("_stretch")).agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("occurrences"),
        F.count_if(~F.col("analyzed")).alias("unanalyzed"))
    in_order = Window.partitionBy("fingerprint").orderBy("started")
    begins = F.coalesce(micros("started") - F.lag(micros("ended")).over(in_order) > gap, F.lit(True))
    numbered = (stretches.join(types.filter("ignored").select("fingerprint"), "fingerprint", "left_anti")
                .withColumn("_begins", begins.cast("int")).withColumn("_incident", F.sum("_begins").over(in_order)))
    incidents = numbered.groupBy("fingerprint", "_incident").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("occurrences").alias("occurrences"), F.sum("unanalyzed").alias("unanalyzed"))
    quiet = F.floor((micros("started") - F.lag(micros("ended")).over(in_order)) / 1_000_000).cast("long")
    return incidents.select("fingerprint", "started", "ended", "occurrences", "unanalyzed", quiet.alias("quiet_seconds"))


def call_path(stack: Column) -> Column:
    """The stack's frames in order, each line without the white space around it."""
    lines = F.transform(F.split(stack, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.filter(lines, lambda line: line.rlike("^#[0-9]"))


def find_split_types(raw: DataFrame, types: DataFrame) -> DataFrame:
    """Error types with one call path that headlines or white space have split.

    Equal paths have equal digests, which travel in place of the stacks. A group also
    tells how often an error came back under another fingerprint than the hidden one.
    """
    def paths(rows: DataFrame, *others: str) -> DataFrame:
        path = call_path(F.col("stack"))
        return (rows.filter(F.col("stack").isNotNull()).select("fingerprint", *others, path.alias("_path"))
                .select("fingerprint", *others, F.sha2(F.array_join("_path", "\n"), 256).alias("path"), F.size("_path").alias("frames")))

    records = (paths(ex.parse_error_files(raw), "ts").groupBy("fingerprint")
               .agg(F.count("*").alias("files"), F.max("ts").alias("latest"), F.max(F.struct("path", "frames")).alias("seen")))
    stored = (types.select("fingerprint", "ignored")
              .join(paths(types).select("fingerprint", F.struct("path", "frames").alias("stored")), "fingerprint", "left"))
    both = (records.join(stored, "fingerprint", "full").withColumn("p", F.coalesce("seen", "stored"))
            .filter(F.col("p.frames") > 0).select("fingerprint", "p.path", "p.frames", F.coalesce("files", F.lit(0)).alias("files"),
                                                  "latest", F.coalesce("ignored", F.lit(False)).alias("ignored")))
    groups = both.groupBy("path").agg(
        F.min("fingerprint").alias("group_id"), F.count("*").alias("types"), F.count_if("ignored").alias("ignored"),
        F.max("frames").cast("long").alias("frames"), F.sum("files").alias("files"),
        F.sum(F.when(~F.col("ignored"), F.col("files")).otherwise(0)).alias("visible"), F.max("latest").alias("latest"))
    return groups.filter("types > 1").select(
        "group_id", "types", "ignored", "frames", "files",
        F.when(F.col("ignored") > 0, F.col("visible")).otherwise(0).alias("came_back"), "latest")


def repair_error_types(types: DataFrame, occ: DataFrame, raw: DataFrame) -> DataFrame:
    """The error types as their occurrences and error files say they should be.

    Puts first and last times in order and widens them, raises counts to the stored
    occurrences, fills in missing stacks and adds types that only occurrences
    know. What is right stays, so a second repair changes nothing.
    """
    facts = occ.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(
        F.count("*").alias("_n"), F.min("ts").alias("_min"), F.max("ts").alias("_max"),
        F.max_by(F.struct("file", "line", "severity"), F.struct("ts", "id")).alias("_newest"))
    known = types.select(*ERROR_TYPE_COLUMNS, F.lit(True).alias("_known"))
    merged = known.join(facts, "fingerprint", "full")
    # Stacks are read from the files of those types alone that have none.
    missing = merged.filter(F.col("stack").isNull()).select("fingerprint")
    stack, _ = ex.strip_request_data(ex.capped_text())
    stacks = (raw.filter(F.col("content").isNotNull()).select(stack.alias("_stack")).withColumn("fingerprint", ex.fingerprint("_stack"))
              .join(missing, "fingerprint", "left_semi").dropDuplicates(["fingerprint"]))
    new = F.col("_known").isNull()
    kept = lambda name: F.when(new, F.col(f"_newest.{name}")).otherwise(F.col(name))
    values = {
        "stack": F.coalesce("stack", "_stack"),
        "file": kept("file"), "line": kept("line"), "severity": kept("severity"),
        "first_seen": F.least("first_seen", "last_seen", "_min"),
        "last_seen": F.greatest("first_seen", "last_seen", "_max"),
        "occurrence_count": F.greatest("occurrence_count", "_n"),
        "ignored": F.coalesce("ignored", F.lit(False)),
    }
    return merged.join(stacks, "fingerprint", "left").select(*[values.get(c, F.col(c)).alias(c) for c in ERROR_TYPE_COLUMNS])
