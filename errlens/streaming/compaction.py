"""The batch folders of a continuous import, and their compaction.

The import writes every micro-batch to folders of its own. Compaction merges what
all finished batches left into a new folder, and then names that folder in a
small file that appears in one step. From then on readers open the merged tables
and later batches only. A compaction that breaks off leaves a folder that nobody reads.
The folders of merged batches stay, since a reader may still have them open.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errlens.sources.once import read_notes, write_once

# The import's tables and the key whose latest row counts.
KEYS = {"records": "code", "occurrences": "code", "stacks": "fingerprint", "error_types": "fingerprint"}

# Text in one merged data file, before Parquet encodes and compresses it.
FILE_BYTES = 1 << 30
ROW_BYTES = 200  # all columns of an occurrence but its texts

MERGED = "through BIGINT, top_id BIGINT, folder STRING"


def finish_batch(spark: SparkSession, sink: str, epoch: int) -> None:
    """Note that all tables of a batch are written."""
    write_once(spark, f"{sink}/finished/{epoch:012d}.json", json.dumps({"epoch": epoch}) + "\n")


def newest_merge(spark: SparkSession, sink: str, epoch: int | None = None):
    """The latest compaction that holds no batch after ``epoch``, or None."""
    notes = read_notes(spark, f"{sink}/compactions", MERGED)
    if epoch is not None:
        notes = notes.filter(F.col("through") <= epoch)
    return notes.orderBy(F.desc("through")).first()


def latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch."""
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    rows = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return rows.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_rows(spark: SparkSession, sink: str, name: str, epoch: int | None = None) -> DataFrame:
    """A table as batch ``epoch``, or the last one, left it.

    A batch that is run again doesn't see its first try. Merged rows aren't
    shuffled: those that later batches replaced are left out by their keys.
    """
    key, batches = KEYS[name], spark.read.parquet(f"{sink}/{name}")
    if epoch is not None:
        batches = batches.filter(F.col("batch_id") <= epoch)
    merge = newest_merge(spark, sink, epoch)
    if merge is None:
        return latest(batches, [key])
    recent = latest(batches.filter(F.col("batch_id") > merge["through"]), [key])
    merged = spark.read.schema(recent.schema).parquet(f"{merge['folder']}/{name}").select(*recent.columns)
    return merged.join(recent.select(key), key, "left_anti").unionByName(recent)


def top_id(spark: SparkSession, sink: str, epoch: int) -> int:
    """The highest occurrence id given up to a batch, replaced rows included; 0 for none."""
    merge = newest_merge(spark, sink, epoch)
    since, top = (merge["through"], merge["top_id"]) if merge else (-1, 0)
    later = spark.read.parquet(f"{sink}/occurrences").filter((F.col("batch_id") > since) & (F.col("batch_id") <= epoch))
    return max(top, later.agg(F.max("id")).first()[0] or 0)


def compact(spark: SparkSession, sink: str, ended: bool = False) -> bool:
    """Merge all finished batches; False when there's nothing new to merge.

    While the import goes on, its last batch may have to run again, so it is left
    out. Pass ``ended`` once the query has ended without an error, to merge that one too.
    """
    last = read_notes(spark, f"{sink}/finished", "epoch BIGINT").agg(F.max("epoch")).first()[0]
    through = -1 if last is None else last if ended else last - 1
    before = newest_merge(spark, sink)
    if through < 0 or before and before["through"] >= through:
        return False
    folder = f"{sink}/merged/{uuid.uuid4().hex}"
    for name in KEYS:
        rows = current_rows(spark, sink, name, through)
        if name == "occurrences":
            _write_days(rows, f"{folder}/{name}")
        else:
            rows.hint("rebalance").write.parquet(f"{folder}/{name}")
    note = {"through": through, "top_id": top_id(spark, sink, through), "folder": folder}
    return write_once(spark, f"{sink}/compactions/{through:012d}.json", json.dumps(note) + "\n")


def _write_days(occ: DataFrame, path: str) -> None:
    """Write one file a day, or more for a day that is too large for one."""
    rows = occ.withColumn("day", F.to_date("ts"))
    size = F.sum(F.coalesce(F.octet_length("message"), F.lit(0)) + F.coalesce(F.octet_length("file"), F.lit(0)) + ROW_BYTES)
    days = rows.groupBy("day").agg((F.floor(size / FILE_BYTES) + 1).alias("_files"))
    share = F.pmod(F.xxhash64("code"), F.col("_files"))
    (rows.join(days, "day").withColumn("_share", share).repartition("day", "_share").drop("_files", "_share")
     .write.partitionBy("day").parquet(path))


def merged_days(spark: SparkSession, sink: str) -> DataFrame:
    """Occurrences, error types and data files of every day in the newest compaction."""
    merge = newest_merge(spark, sink)
    if merge is None:
        raise ValueError(f"{sink} has not been compacted")
    stored = spark.read.schema("fingerprint string, day date").parquet(f"{merge['folder']}/occurrences")
    return stored.select("day", "fingerprint", F.col("_metadata.file_path").alias("_file")).groupBy("day").agg(
        F.count("*").alias("occurrences"), F.count_distinct("fingerprint").alias("types"), F.count_distinct("_file").alias("files"))
