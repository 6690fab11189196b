"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents are sets of five-word shingles; two of them are linked when their sets
have a similarity of 0.8 or more, and the links' connected components are the
groups of near duplicates. The join treats small and large sets differently:

* Two small sets are similar exactly when they share a subset of a size that
  follows from their own sizes. Small sets list all such subsets, and sets that
  meet in one are linked without any further comparison.
* Large sets are found through inverted lists. Rare shingles come first in one
  order for all documents, so a pair that is similar meets in a list near the
  start of both sets. Shingles of a single document never make a list.

The boundary is the size at which listing subsets begins to cost more than
inverted lists, by the sizes found in the table.

A list may hold a large share of all documents, so pairs are not listed from it.
Each list compares its members with one of them, its most typical, and lets that
one go; members that are connected by then need no comparison. This repeats
until the pairs left are few against the lists, and those are compared outright.
No pair that could link two groups is left out.

Shingles are 64-bit hashes. In the lists they keep 32 bits within a share of at
least 1/256 of all hashes; two of a pair's shingles fall together by chance in
about one of a million pairs of ordinary documents.

Defined cases: documents without words (null, empty, white space) have an empty
set and are linked with nothing; fewer than five words are one shingle; repeated
rows and equal sets are one member of the join; rows without an id get their
group like any other; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from functools import cache
from hashlib import blake2b
from itertools import combinations, count
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import read_table, settle
from .workers import in_small_batches, map_batches, ship_package

WORDS = 5
# Largest set that may count as small, and what an entry of an inverted list costs against a subset listed.
SMALL_SETS = 24
LIST_COST = 4
SHARE_ENTRIES = 2_000_000
# Shingles in this share of all documents are known to every task: at most mean set size / share of them exist.
FREQUENT = 0.02
PAIRS_PER_ENTRY = 4


def least_overlap(a: int, b: int) -> int:
    """Shingles that sets of these sizes must share for a similarity of 0.8."""
    return -(-80 * (a + b) // 180)


# --- shingles ---------------------------------------------------------------

_random = np.random.default_rng(5)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_WORD_CODES = _random.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = int(_random.integers(1, 2**62)) * 4 + 1


# Words are hashed in blocks of this many bytes, as a hash takes eight times the memory of a byte.
BLOCK = 1 << 17
# Powers of the base and of its inverse modulo 2**64.
_POWERS, _INVERSES = (np.cumprod(np.r_[np.uint64(1), np.full(BLOCK, b, np.uint64)], dtype=np.uint64)
                      for b in (_BASE, pow(_BASE, -1, 2**64)))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (h >> np.uint64(29))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, wherever it stands and however many blocks it reaches into."""
    hashes, sums = np.zeros(len(starts), np.uint64), np.zeros(BLOCK + 1, np.uint64)
    for at in range(0, len(data), BLOCK):
        block = data[at:at + BLOCK]
        np.cumsum(_BYTE_CODES[block] * _POWERS[:len(block)], out=sums[1:len(block) + 1])
        first, last = np.searchsorted(starts, (at, at + len(block)))
        begin, end = starts[first:last] - at, np.minimum(ends[first:last] - at, len(block))
        hashes[first:last] = (sums[end] - sums[begin]) * _INVERSES[begin]
        if first and ends[first - 1] > at:  # a word from an earlier block goes on
            shift = np.uint64(pow(_BASE, at - int(starts[first - 1]), 2**64))
            hashes[first - 1:first] += sums[np.minimum(ends[first - 1:first] - at, len(block))] * shift
    return _mix(hashes)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each UTF-8 text, A-Z taken as a-z."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    words = _word_hashes(data, starts, ends)
    windows = max(0, len(words) - WORDS + 1)
    shingles = _mix(sum((words[i:i + windows] * code for i, code in enumerate(_WORD_CODES)), np.zeros(windows, np.uint64)))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    sets = []
    for first, end in zip(bounds, bounds[1:]):
        if end - first >= WORDS:
            sets.append(np.unique(shingles[first:end - WORDS + 1]))
        else:
            short = (words[first:end] * _WORD_CODES[:end - first]).sum(dtype=np.uint64, keepdims=True)
            sets.append(_mix(short + np.uint64(end - first)) if end > first else np.array([], np.uint64))
    return sets


def _set_id(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


PROFILE = ("doc_id long, set_id binary, n_shingles long, small_set array<long>, "
           "frequent array<struct<shingle: long, documents: long>>")


def _profiles(batches):
    """A row per document; the first of a batch also tells the batch's frequent shingles."""
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()),
             pa.list_(pa.struct([("shingle", pa.int64()), ("documents", pa.int64())]))]
    for batch in batches:
        for part in in_small_batches(batch, "text"):
            sets = shingle_sets(part.column("text").to_pylist())
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(8, FREQUENT / 2 * len(sets))
            frequent = [{"shingle": s, "documents": n} for s, n in
                        zip(values[often].view(np.int64).tolist(), counts[often].tolist())]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([_set_id(s) for s in sets], kinds[1]),
                pa.array([len(s) for s in sets], kinds[2]),
                pa.array([s.view(np.int64).tolist() if 0 < len(s) <= SMALL_SETS else None for s in sets], kinds[3]),
                pa.array([frequent] + [None] * (len(sets) - 1), kinds[4]),
            ], ["doc_id", "set_id", "n_shingles", "small_set", "frequent"])


# --- small sets -------------------------------------------------------------

@cache
def partner_sizes(size: int) -> list[int]:
    """Sizes of the sets that a set of this size can be similar to."""
    return [b for b in range(1, size * 5 // 4 + 1) if least_overlap(size, b) <= min(size, b)]


def subset_count(size: int) -> int:
    return sum(comb(size, least_overlap(size, b)) for b in partner_sizes(size))


def cheapest_boundary(sizes: dict[int, int]) -> int:
    """The largest set size for which subsets are listed."""
    def cost(boundary: int) -> int:
        listed = sum(n * subset_count(s) for s, n in sizes.items() if s <= boundary)
        return listed + sum(n * s * LIST_COST for s, n in sizes.items() if 5 * s >= 4 * boundary)
    return min(range(SMALL_SETS + 1), key=cost)


def _subsets(boundary: int):
    def listed(batches):
        for batch in batches:
            keys, ids, smaller = [], [], []
            for set_id, shingles in zip(batch.column("set_id").to_pylist(), batch.column("small_set").to_pylist()):
                size, codes = len(shingles), np.sort(np.array(shingles, np.int64))
                for other in partner_sizes(size):
                    if other > boundary:
                        continue
                    sizes = bytes([min(size, other), max(size, other)])
                    for chosen in combinations(range(size), least_overlap(size, other)):
                        keys.append(blake2b(sizes + codes[list(chosen)].tobytes(), digest_size=16).digest())
                        ids.append(set_id)
                        smaller.append(size <= other)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.binary()),
                                              pa.array(smaller, pa.bool_())], ["subset", "set_id", "smaller"])
    return listed


def small_set_links(sets: DataFrame, boundary: int) -> DataFrame:
    """Links between sets of at most ``boundary`` shingles. Every set that lists
    a subset is similar to every set of the smaller size that lists it."""
    listed = map_batches(sets.where(F.col("n_shingles") <= boundary).select("set_id", "small_set"), _subsets(boundary),
                         "subset binary, set_id binary, smaller boolean")
    hubs = listed.groupBy("subset").agg(F.min(F.when(F.col("smaller"), F.col("set_id"))).alias("other"), F.count("*").alias("n"))
    return (listed.join(hubs.where("n > 1 AND other IS NOT NULL").drop("n"), "subset")
            .where("set_id <> other").select(F.col("set_id").alias("node"), "other").distinct())


# --- large sets -------------------------------------------------------------

ENTRIES = "share int, batch long, shingles binary, owners binary, documents binary, set_ids array<binary>, sizes array<long>"


def _entries(shares: int, least_size: int, frequent: np.ndarray, frequent_documents: np.ndarray):
    """Shingles of a batch of documents, dealt into shares. Share -1 goes back to
    the batch at once: its sets, and its frequent shingles with their counts."""
    def deal(batches):
        seen: set[bytes] = set()
        # Batches are told apart by their task, as tasks can hold the same texts.
        names = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in in_small_batches(batch, "text"):
                new = {}
                for shingles in shingle_sets(part.column("text").to_pylist()):
                    if len(shingles) >= max(1, least_size) and (set_id := _set_id(shingles)) not in seen:
                        seen.add(set_id)
                        new[set_id] = shingles
                if not new:
                    continue
                name, sizes = next(names), [len(s) for s in new.values()]
                shingles, owners = np.concatenate(list(new.values())), np.repeat(np.arange(len(new), dtype=np.uint16), sizes)
                share = (shingles >> np.uint64(32)) % np.uint64(shares)
                place = np.searchsorted(frequent, shingles)
                known = frequent[np.minimum(place, len(frequent) - 1)] == shingles if len(frequent) else np.zeros(len(shingles), bool)
                keys = (share[known] << np.uint64(32)) | (shingles[known] & np.uint64(0xFFFFFFFF))
                rows = [(-1, name, keys.tobytes(), owners[known].tobytes(),
                         frequent_documents[place[known]].tobytes(), list(new), sizes)]
                share, shingles, owners = share[~known], shingles[~known].astype(np.uint32), owners[~known]
                order = np.argsort(share, kind="stable")
                share, shingles, owners = share[order], shingles[order], owners[order]
                cuts = np.flatnonzero(np.diff(share, prepend=-1.0, append=-1.0))
                rows += [(int(share[a]), name, shingles[a:b].tobytes(), owners[a:b].tobytes(), None, None, None)
                         for a, b in zip(cuts, cuts[1:])]
                kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 [c.split()[0] for c in ENTRIES.split(", ")])
    return deal


def _shared(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
    """Of one share, the shingles that several sets hold, sent back to their batches with the number of sets."""
    lengths = entries["shingles"].map(len).to_numpy() // 4
    shingles = np.frombuffer(b"".join(entries["shingles"]), np.uint32)
    _, which, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    documents, rows = counts[which].astype(np.uint32), []
    for name, owners, end, length in zip(entries["batch"], entries["owners"], np.cumsum(lengths), lengths):
        own = slice(end - length, end)
        several = documents[own] > 1
        if several.any():
            keys = (np.uint64(key[0]) << np.uint64(32)) | shingles[own][several].astype(np.uint64)
            rows.append((name, keys.tobytes(), np.frombuffer(owners, np.uint16)[several].tobytes(), documents[own][several].tobytes()))
    return pd.DataFrame(rows, columns=["batch", "shingles", "owners", "documents"])


def _listed_sets(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
    """The sets of one batch that can have a similar one: their shared shingles, rarest first."""
    about = entries[entries["set_ids"].notna()].iloc[0]
    keys, owners, documents = (np.frombuffer(b"".join(entries[c]), kind) for c, kind in
                               (("shingles", np.uint64), ("owners", np.uint16), ("documents", np.uint32)))
    order = np.lexsort((keys, documents, owners))
    keys, bounds = keys[order].view(np.int64), np.searchsorted(owners[order], np.arange(len(about["sizes"]) + 1))
    rows = [(set_id, size, keys[a:b]) for set_id, size, a, b in zip(about["set_ids"], about["sizes"], bounds, bounds[1:])
            if 5 * (b - a) >= 4 * size]
    return pd.DataFrame(rows, columns=["set_id", "n", "shared"])


def listed_sets(texts: DataFrame, shares: int, least_size: int, frequent: list) -> DataFrame:
    """set_id, n (its size) and shared (its shingles that other sets hold too, in
    the common order) of every set of ``least_size`` or more that can have a similar one."""
    known = sorted((s % 2**64, n) for s, n in frequent)
    deal = _entries(shares, least_size, np.array([s for s, _ in known], np.uint64), np.array([n for _, n in known], np.uint32))
    # Written down, so that both uses see the same batches.
    entries = settle(map_batches(texts, deal, ENTRIES), "entries")
    back = "batch long, shingles binary, owners binary, documents binary"
    shared = entries.where("share >= 0").select("share", "batch", "shingles", "owners").groupBy("share").applyInPandas(_shared, back)
    own = entries.where("share = -1").drop("share")
    return (own.unionByName(shared, allowMissingColumns=True).groupBy("batch")
            .applyInPandas(_listed_sets, "set_id binary, n long, shared array<long>").dropDuplicates(["set_id"]))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (node, other) whose sets have the similarity asked for."""
    of = lambda name: sets.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shared").alias(f"shared_{name}"))
    both = pairs.join(of("node"), "node").join(of("other"), "other")
    overlap = F.size(F.array_intersect("shared_node", "shared_other"))
    return both.where(180 * overlap >= 80 * (F.col("n_node") + F.col("n_other"))).select("node", "other")


def large_set_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Components (node, component) of ``links`` and of all similar pairs of ``sets``."""
    # rest: how many shingles of the set remain from this one on, the most that a pair meeting here first can share.
    lists = settle(sets.select("set_id", "n", F.size("shared").alias("s"), F.posexplode("shared").alias("at", "shingle"))
                   .select("set_id", "n", "shingle", (F.col("s") - F.col("at")).alias("rest"))
                   .where("5 * rest >= 4 * n"), "lists")
    # Most entries lie in lists of one set, or of sets too unlike in size to be similar.
    met = lists.groupBy("shingle").agg(F.min("n").alias("least_n"), F.count("*").alias("m")).where("m > 1")
    lists = lists.join(met, "shingle").where("9 * rest >= 4 * (n + least_n)").select("set_id", "n", "shingle", "rest")
    groups = components(links)
    fits = "9 * least(rest, other_rest) >= 4 * (n + other_n)"
    worth = PAIRS_PER_ENTRY
    while True:
        # Members left in a list matter when it joins several groups and they can still reach one of its sets.
        labels = groups.withColumnRenamed("node", "set_id")
        member = settle(lists.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "lists")
        about = member.groupBy("shingle").agg(F.min("n").alias("least_n"), F.min("component").alias("a"), F.max("component").alias("b"))
        lists = settle(member.join(about.where("a <> b"), "shingle").where("9 * rest >= 4 * (n + least_n)")
                       .select("set_id", "n", "shingle", "rest", "component"), "lists")
        by_group = lists.groupBy("shingle", "component").agg(F.count("*").alias("m"))
        entries, pairs = (by_group.groupBy("shingle").agg(F.sum("m").alias("m"), F.sum(F.col("m") * F.col("m")).alias("own"))
                          .agg(F.coalesce(F.sum("m"), F.lit(0)), F.coalesce(F.sum((F.col("m") * F.col("m") - F.col("own")) / 2), F.lit(0))).first())
        if not pairs:
            return groups
        few = pairs <= worth * entries
        worth *= 4  # lists that typical members don't connect hold few real links; soon comparing outright is the shorter way
        if few:
            others = lists
        else:
            typical = F.struct((F.col("rest") / F.col("n")).alias("share"), "set_id", "n", "rest", "component")
            others = lists.groupBy("shingle").agg(F.max(typical).alias("t")).select("shingle", "t.*")
        others = others.select("shingle", F.col("set_id").alias("other"), F.col("n").alias("other_n"),
                               F.col("rest").alias("other_rest"), F.col("component").alias("other_component"))
        met = (lists.join(others, "shingle").where("component <> other_component").where(fits)
               .where("set_id < other" if few else "set_id <> other").select(F.col("set_id").alias("node"), "other").distinct())
        groups = components(_similar(met, sets).union(groups.select("node", F.col("component").alias("other"))))
        if few:
            return groups
        lists = lists.drop("component").join(others.select("shingle", F.col("other").alias("set_id")), ["shingle", "set_id"], "left_anti")


# --- the join ---------------------------------------------------------------

def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id of the group) per row."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    profiles = settle(map_batches(texts, _profiles, PROFILE), "set_profiles")
    rows, entries = profiles.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    frequent = (profiles.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.documents").alias("n"))
                .where(F.col("n") >= FREQUENT * rows).collect())
    small = profiles.where("small_set IS NOT NULL")
    sizes = {r["n_shingles"]: r["count"] for r in small.groupBy("n_shingles").count().collect()}
    boundary = cheapest_boundary(sizes)
    links = small_set_links(small.dropDuplicates(["set_id"]), boundary)
    shares = max(256, entries // SHARE_ENTRIES)
    sets = settle(listed_sets(texts, shares, -(-4 * boundary // 5), frequent), "listed_sets")
    groups = large_set_groups(sets, links).withColumnRenamed("node", "set_id")
    grouped = (profiles.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
               .join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("set_id", "component_id")
    return (profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    groups = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
