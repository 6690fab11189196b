"""Ranks over an ordering: small top-k and whole-table positions.

Spark's ``row_number`` over a window without ``partitionBy`` pulls every row
into one task. These helpers avoid that:

* ``top_k`` keeps the first ``k`` rows with ``orderBy(...).limit(k)``, which
  plans as a distributed top-k (each task keeps ``k`` rows), then numbers the
  ``k`` survivors; its memory is bounded by ``k``, not by the data.
* ``global_rank`` gives every row its position in a total order. It sorts with
  range partitioning, tags each row with its partition and position inside the
  partition, freezes that layout with a reliable checkpoint, and adds the row
  counts of the earlier partitions. The only small table is one row per
  partition.
* ``nth_row`` finds the row at position ``n`` of an order led by a time column:
  per-day counts (one row per day) locate its day, and a sort of that day's rows
  finds it.
* ``prefix_count`` gives every row the number of flagged rows before it (a
  distributed prefix sum, built like ``global_rank``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from errlens.session import shared_dir

# Up to this row of an order, each task may keep all rows before it; beyond it, positions are counted.
DEEP_ROW = 10_000

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank",
          offset: int = 0, rank_type: str = "int") -> DataFrame:
    """Rows ``offset + 1`` to ``offset + k`` of the order, ranked from 1."""
    picked = df.orderBy(*order)
    if offset:
        picked = picked.offset(offset)
    picked = picked.limit(k)
    w = Window.orderBy(*order)
    return picked.withColumn(rank_col, F.row_number().over(w).cast(rank_type))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order``, which must be total."""
    spark = df.sparkSession
    shared_dir(spark)  # reliable checkpoints need the shared folder
    tagged = df.orderBy(*order).withColumn("_gid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    pid = F.shiftright(F.col("_gid"), _PARTITION_BITS)
    per_part = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per partition: its size is bounded by the partition count.
    joined = tagged.join(F.broadcast(offsets), pid == F.col("_pid"))
    local = F.col("_gid") - F.shiftleft(F.col("_pid"), _PARTITION_BITS)
    return joined.withColumn(rank_col, (local + F.col("_before") + 1).cast("long")).drop("_gid", "_pid", "_before")


def nth_row(df: DataFrame, time_col: str, order: list[Column], n: int, newest_first: bool = True):
    """Row ``n`` (from 1) of ``order``, whose leading key is ``time_col``
    (descending when ``newest_first``), or None when there are fewer rows.

    Per-day counts (one row per day) locate the day that holds the row, and only
    that day's rows are sorted to find it. No task holds more than ``DEEP_ROW`` rows
    when ``n`` or the day grows. Two one-row results reach the driver.
    """
    day = F.to_date(time_col)
    rows = df.filter(F.col(time_col).isNotNull())
    per_day = rows.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    day_order = F.col("_day").desc() if newest_first else F.col("_day").asc()
    earlier = Window.orderBy(day_order).rowsBetween(Window.unboundedPreceding, -1)
    days = per_day.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    hit = days.filter((F.col("_before") < n) & (F.col("_before") + F.col("_n") >= n)).first()
    if hit is None:
        return None
    of_day, place = rows.filter(day == F.lit(hit["_day"])), n - hit["_before"]
    if place <= DEEP_ROW:
        return of_day.orderBy(*order).offset(place - 1).first()
    return global_rank(of_day, order, "_rank").filter(F.col("_rank") == place).drop("_rank").first()


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a Python datetime, exact to the microsecond."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def prefix_count(df: DataFrame, order: list[Column], flag_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: how many rows strictly before each row in ``order``
    (which must be total) have ``flag_col`` true.

    The distributed prefix sum: a range-partitioned sort frozen by a
    checkpoint, per-partition flag counts (one row per partition) turned into
    offsets, and a running count inside each partition.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_gid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_gid"), _PARTITION_BITS)
    flag = F.col(flag_col).cast("long")
    per_part = tagged.groupBy(pid.alias("_pid")).agg(F.sum(flag).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy("_gid").rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(flag).over(inside), F.lit(0))
    # One row per partition: its size is bounded by the partition count.
    return (tagged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, (F.col("_off") + local).cast("long"))
            .drop("_gid", "_pid", "_off"))
