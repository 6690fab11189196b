"""Approximate nearest neighbours by collision counting on single projections.

Every vector is projected onto a number of random lines, and each line keeps the
projections in sorted order. A query opens a window around its own projection on
every line; the windows widen by a constant factor from round to round (virtual
rehashing), and each vector counts the lines on which it lies inside. The first
windows hold half of a line: below that, only copies collide often enough. Vectors
that reach the collision threshold are verified by their exact inner product.
Windows widen until enough vectors were verified or every vector was counted.

Largest inner product becomes smallest distance by one more coordinate that
gives all stored vectors the same length. Queries and vectors are dealt into
blocks of bounded size, and every pair of blocks is one cell of work; the best
of each cell meet in a merge by query. Equal vectors of a block are searched
once, with as many ids as an answer can hold.

Defined cases: vectors that are null, all zero, or hold null or non-finite
components take no part; nor do rows without an id, or of another dimension than
most; equal scores go to the smaller id; a query with few candidates gets all of
them; repeated rows of one id give one result; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, settle
from .workers import ship_package

LINES = 64
# Share of the lines on which a vector has to fall into the window.
COLLISIONS = 0.7
WIDENING = 1.15
# Share of a block that is verified before the windows stop widening.
VERIFIED = 0.25
BLOCK_ROWS = 8_192
QUERY_BLOCK_ROWS = 2_048


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can take part, one per id."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), value).where(
        F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _search(queries: np.ndarray, vectors: np.ndarray, lines: np.ndarray, longest: float, enough: int):
    """Index of each query with the indexes of the vectors to verify for it."""
    lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    places = vectors @ lines[:-1] + lift[:, None] * lines[-1]
    order = np.argsort(places, axis=0)
    places = np.take_along_axis(places, order, 0)
    # Where each vector stands on each line: it lies in a window if its rank does.
    ranks = np.empty(order.T.shape, np.uint16 if len(vectors) < 1 << 16 else np.uint32)
    np.put_along_axis(ranks, order.T, np.arange(len(vectors), dtype=ranks.dtype)[None, :], 1)
    needed = int(np.ceil(COLLISIONS * lines.shape[1]))
    quarter = len(vectors) // 4
    middle, extent = places[-1 - quarter] - places[quarter], places[-1] - places[0]
    width = max(float(np.median(middle)) / 2, float(np.median(extent)) / 100, 1e-9)
    asked = queries @ lines[:-1]
    waiting = np.arange(len(queries))
    while len(waiting):
        low, high = (np.stack([np.searchsorted(places[:, i], asked[waiting, i] + side * width, where)
                               for i in range(lines.shape[1])], axis=1) for side, where in ((-1, "left"), (1, "right")))
        narrow = []
        for query, starts, ends in zip(waiting, low, high):
            inside = ranks - starts.astype(ranks.dtype)[:, None] < (ends - starts).astype(ranks.dtype)[:, None]
            found = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= needed)
            if len(found) >= enough or (ends - starts).sum() == order.size:
                yield query, found
            else:
                narrow.append(query)
        waiting, width = np.array(narrow, int), width * WIDENING


def nearest(queries: DataFrame, vectors: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of
    each query with vectors of another id. Both tables come from usable_vectors,
    written down before."""
    shape = vectors.select(F.size("embedding").alias("d")).groupBy("d").count().orderBy(F.desc("count"), "d").first()
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ship_package(vectors.sparkSession)
    dimension = shape["d"]
    longest, total = vectors.where(F.size("embedding") == dimension).agg(
        F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))), F.count("*")).first()
    longest = float(np.sqrt(longest)) * (1 + 1e-9)
    blocks = -(-total // BLOCK_ROWS)
    query_blocks = -(-queries.count() // QUERY_BLOCK_ROWS) or 1
    lines = np.random.default_rng(seed).standard_normal((dimension + 1, LINES))

    def cell(key: tuple, asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if asked.empty or stored.empty:
            return none
        stored = stored.sort_values("vec_id")
        ids, matrix = stored["vec_id"].to_numpy(), np.stack(stored["embedding"].to_numpy()).astype("float64")
        distinct, which = np.unique(matrix, axis=0, return_inverse=True)
        by_vector = np.argsort(which.ravel(), kind="stable")
        starts = np.searchsorted(which.ravel()[by_vector], np.arange(len(distinct) + 1))
        question = np.stack(asked["embedding"].to_numpy()).astype("float64")
        # Single precision sorts out the vectors that can't be among the best; the others get their exact score.
        rough = (distinct / longest).astype("float32")
        rough_question = (question / np.sqrt((question ** 2).sum(1, keepdims=True))).astype("float32")
        enough = max(20 * k, int(VERIFIED * len(distinct)))
        out = []
        own_ids = asked["vec_id"].to_numpy()
        for at, found in _search(question, distinct, lines, longest, enough):
            own_id, guess = own_ids[at], rough[found] @ rough_question[at]
            if len(found) > k:
                found = found[guess >= np.partition(guess, -k - 1)[-k - 1] - 1e-5]
            scores = (distinct[found] * question[at]).sum(1)
            # Only vectors at least as near as the k-th, each with the smallest ids that an answer can hold.
            best = np.flatnonzero(scores >= (np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf))
            for i in best:
                members = ids[by_vector[starts[found[i]]:min(starts[found[i] + 1], starts[found[i]] + k + 1)]]
                out.append((own_id, members[members != own_id], scores[i]))
        frame = pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).explode("vec_id").dropna()
        frame = frame.astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        return frame.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    same = F.size("embedding") == dimension
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.where(same).select("vec_id", "embedding", share(query_blocks).alias("q"), every(blocks).alias("b"))
    stored = vectors.where(same).select("vec_id", "embedding", share(blocks).alias("b"), every(query_blocks).alias("q"))
    found = (asked.groupBy("q", "b").cogroup(stored.groupBy("q", "b"))
             .applyInPandas(cell, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id, by inner product."""
    vectors = settle(usable_vectors(read_table(spark, tables_dir, "embeddings")), "vectors")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)
