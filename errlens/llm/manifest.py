"""A Merkle manifest of a dataset, with a witness for every document.

Each document is a leaf. The leaves of a source ascend by doc_id, and every 16
neighbours become one node until one is left, the source's root; the roots of all
sources become the dataset's root in the same way. A leaf's witness is the list of its
neighbours on the way up. Whoever has the root, a document and its witness can
tell whether the document is the one that went into the manifest.

Nodes are appended one after another to a subtree of up to 4096. A run of 16 that
is complete closes, and gives its neighbours to the witnesses of all leaves below
it: they hang on the open subtree, so extending them costs one step for each
node and not one for each leaf. Spark builds these subtrees side by side. Their roots are
further appends to the subtrees of the next round, whose witnesses extend those below.

A manifest has one row per subtree with its documents, their leaves and the
witness of its root, so it grows by about 100 bytes a document.

Defined cases: null values count as such and differ from empty ones; null sources
are a source of their own; repeated rows are leaves of their own, in
the order of their digests; an empty table has an empty manifest; columns other
than those of documents are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from errlens.operators.ranking import global_rank

from .tables import settle
from .workers import map_batches

FANOUT = 16
HEIGHT = 3
SUBTREE = FANOUT ** HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

WITNESS = "array<struct<before: string, after: string>>"
WITNESS_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest() -> Column:
    """SHA-256 over the document's columns, each with its length in bytes in front."""
    def written(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, COLUMNS)), 256)


def digest_of(*texts: str) -> str:
    digest = sha256()
    for text in texts:
        digest.update(text.encode())
    return digest.hexdigest()


class Node:
    """A digest, and once its run has closed the neighbours in it and the node they became."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str):
        self.digest, self.parent = digest, None

    def witness(self) -> Iterator[tuple[str, str]]:
        """The neighbours before and after on every level, from here up to the last closed run."""
        node = self
        while node.parent:
            yield node.before, node.after
            node = node.parent


class Subtree:
    """Nodes appended so far; ``runs`` has the open run of every level."""

    def __init__(self):
        self.runs: list[list[Node]] = [[]]

    def append(self, node: Node, level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append(node)
        if len(self.runs[level]) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [node.digest for node in run]
        parent = Node(digest_of(*digests))
        for i, node in enumerate(run):
            node.before, node.after, node.parent = "".join(digests[:i]), "".join(digests[i + 1:]), parent
        self.append(parent, level + 1)

    def finish(self, height: int) -> str:
        """Close the runs still open below ``height``, where one node is left."""
        for level in range(height):
            if self.runs[level]:
                self._close(level)
        return self.runs[height][0].digest


def grow(digests: list[str], tree_size: int) -> tuple[list[Node], str]:
    """The nodes of one subtree and its root. A tree of one subtree ends where one node is left."""
    subtree, nodes = Subtree(), [Node(digest) for digest in digests]
    for node in nodes:
        subtree.append(node)
    height, left = 0, tree_size
    while left > 1 and height < HEIGHT:
        height, left = height + 1, -(-left // FANOUT)
    return nodes, subtree.finish(height)


def _with_roots(subtrees: DataFrame) -> DataFrame:
    """Adds the root of every subtree; needs digests and size."""
    def add(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 16):
                part = batch.slice(start, 16)
                roots = [grow(digests, size)[1] for digests, size in
                         zip(part.column("digests").to_pylist(), part.column("size").to_pylist())]
                yield part.append_column("subtree_root", pa.array(roots, pa.string()))

    return map_batches(subtrees, add, f"{subtrees._jdf.schema().toDDL()}, subtree_root string")


def _rounds(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Subtrees of trees of any size, round after round until every tree has one left.

    ``nodes`` has tree, size (of the tree), place (from 0), digest and further
    columns, which are kept as lists. Each round's subtrees have their number in the tree.
    """
    rounds, carried = [], [c for c in nodes.columns if c not in ("tree", "size", "place", "digest")]
    while True:
        subtree = F.floor(F.col("place") / SUBTREE).alias("subtree")
        member = F.struct("place", "digest", *carried)
        grouped = (nodes.groupBy("tree", "size", subtree).agg(F.array_sort(F.collect_list(member)).alias("m"))  # SUBTREE rows at most
                   .select("tree", "size", "subtree", F.col("m.digest").alias("digests"), *[F.col(f"m.{c}").alias(c) for c in carried]))
        rounds.append(settle(_with_roots(grouped), f"{name}_subtrees"))
        open_trees = rounds[-1].where(F.col("size") > SUBTREE)
        if open_trees.isEmpty():
            return rounds
        nodes, carried = open_trees.select("tree", F.ceil(F.col("size") / SUBTREE).alias("size"),
                                           F.col("subtree").alias("place"), F.col("subtree_root").alias("digest")), []


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """tree and root of every tree, from the round in which one subtree was left."""
    done = [r.where(F.col("size") <= SUBTREE).select("tree", F.col("subtree_root").alias("root")) for r in rounds]
    for more in done[1:]:
        done[0] = done[0].unionByName(more)
    return done[0]


def _witnessed(subtrees: DataFrame) -> DataFrame:
    """tree, place and witness of every node of subtrees whose own witness is ``above``."""
    schema = pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("above", WITNESS_TYPE)])

    def open_up(batches):
        for batch in batches:
            for row in batch.to_pylist():
                above, first = row["above"], row["subtree"] * SUBTREE
                nodes = grow(row["digests"], row["size"])[0]
                for start in range(0, len(nodes), 256):
                    yield pa.RecordBatch.from_pylist([
                        {"tree": row["tree"], "place": first + start + i,
                         "above": [{"before": b, "after": a} for b, a in node.witness()] + above}
                        for i, node in enumerate(nodes[start:start + 256])], schema)

    return map_batches(subtrees.select("tree", "size", "subtree", "digests", "above"), open_up,
                       f"tree long, place long, above {WITNESS}")


def _extend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first round's subtrees with the witness of their root. ``above`` has that of every tree's root."""
    witnesses = None
    for subtrees in reversed(rounds):
        last = subtrees.where(F.col("size") <= SUBTREE).join(above, "tree")
        if witnesses is not None:
            further = (subtrees.where(F.col("size") > SUBTREE)
                       .join(witnesses.withColumnRenamed("place", "subtree"), ["tree", "subtree"]))
            last = last.unionByName(further)
        if subtrees is rounds[0]:
            return last
        witnesses = settle(_witnessed(last), "witnesses")


def build_manifest(docs: DataFrame) -> DataFrame:
    """One row per subtree: source, tree and subtree (its place), size, doc_ids, digests
    (the leaves), source_root, root, and ``above``, the witness of the subtree's own root."""
    leaves = docs.select(F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"),
                         leaf_digest().alias("digest"))
    ranked = settle(global_rank(leaves, [F.asc("source"), F.asc("doc_id"), F.asc("digest")]), "leaves")
    # A source is named by the rank of its first leaf, which also orders the sources.
    sources = settle(ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count("*").alias("size")), "sources")
    placed = ranked.join(sources, ranked["source"].eqNullSafe(sources["source"]))
    rounds = _rounds(placed.select("tree", "size", (F.col("rank") - F.col("tree")).alias("place"), "digest", "doc_id"), "source")
    roots = settle(global_rank(_roots(rounds), [F.asc("tree")]), "source_roots")
    top = roots.select(F.lit(0).cast("long").alias("tree"), F.lit(roots.count()).cast("long").alias("size"), (F.col("rank") - 1).alias("place"),
                       F.col("root").alias("digest"), F.col("tree").alias("source_tree"))
    top_rounds = _rounds(top, "dataset")
    root = _roots(top_rounds).first()
    none = docs.sparkSession.createDataFrame([(0, [])], f"tree long, above {WITNESS}")
    # Witnesses of the sources' roots, by their place among the sources.
    above = (_witnessed(_extend(top_rounds, none)).select(F.col("place") + 1, "above").toDF("rank", "above")
             .join(roots, "rank").select("tree", "above", F.col("root").alias("source_root")))
    manifest = _extend(rounds, settle(above, "source_witnesses").select("tree", "above"))
    return (manifest.join(roots.select("tree", F.col("root").alias("source_root")), "tree")
            .join(sources.select("tree", "source"), "tree")
            .select("source", "tree", "subtree", "size", F.col("doc_id").alias("doc_ids"), "digests", "source_root",
                    F.lit(root["root"] if root else None).cast("string").alias("root"), "above"))


def fold(digest: str, witness: list[tuple[str, str]]) -> str:
    """The root that a leaf and its witness lead to."""
    for before, after in witness:
        digest = digest_of(before, digest, after)
    return digest


def _numbered(rows: DataFrame) -> DataFrame:
    """Tells rows with the same id apart."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))


def verify(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Hold documents against a written manifest.

    Per document of the manifest: doc_id, leaf, source_root and root as recorded,
    proof_sha256 (digest of its witness), folded_root (where the document leads to
    as ``docs`` has it now) and verified. A document that ``docs`` lacks has no
    folded_root; documents that the manifest doesn't hold aren't listed.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("leaf", pa.string()), ("source_root", pa.string()), ("root", pa.string()),
                        ("proof_sha256", pa.string()), ("folded_root", pa.string())])

    def check(batches):
        for batch in batches:
            for row in batch.to_pylist():
                above = [(w["before"], w["after"]) for w in row["above"]]
                nodes = grow(row["digests"], row["size"])[0]
                out = {"doc_id": row["doc_ids"], "leaf": row["digests"], "proof_sha256": [], "folded_root": []}
                now = {c["place"]: c["now"] for c in row["current"] or []}
                for i, node in enumerate(nodes):
                    witness = [*node.witness(), *above]
                    out["proof_sha256"].append(digest_of(*(text for pair in witness for text in pair)))
                    out["folded_root"].append(fold(now[i], witness) if i in now else None)
                out |= {name: [row[name]] * len(nodes) for name in ("source_root", "root")}
                yield pa.RecordBatch.from_pydict(out, schema)

    recorded = manifest.select("tree", "subtree", F.posexplode(F.arrays_zip("doc_ids", "digests")).alias("place", "d")).select(
        "tree", "subtree", "place", F.col("d.doc_ids").alias("doc_id"), F.col("d.digests").alias("digest"))
    current = _numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest")))
    recorded = _numbered(recorded).drop("digest")
    same = recorded["doc_id"].eqNullSafe(current["doc_id"]) & (recorded["copy"] == current["copy"])
    found = (recorded.join(current, same).groupBy("tree", "subtree")
             .agg(F.collect_list(F.struct("place", F.col("digest").alias("now"))).alias("current")))  # SUBTREE rows at most
    checked = map_batches(manifest.join(found, ["tree", "subtree"], "left").drop("source", "tree", "subtree"), check,
                          "doc_id long, leaf string, source_root string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
