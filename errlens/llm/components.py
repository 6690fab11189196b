"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settle


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node, and the node, to the smallest of them.

    ``links`` holds (node, other) with other < node. One step moves the larger
    neighbours, the other step the smaller ones; both keep components whole.
    """
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    if larger:
        moved = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        tied = links.join(least, "node")
        moved = tied.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            least.where("least < node").select("node", F.col("least").alias("other")))
    return moved.where("node <> other").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node reachable from it, for
    every node of ``links`` (node, other) but those smallest ones themselves."""
    ordered = links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    now, state = settle(ordered.distinct(), "links"), None
    while True:
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("component"))
        now = settle(_star(_star(now, larger=True), larger=False), "links")
