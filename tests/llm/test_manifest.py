"""The Merkle manifest against a plain version that builds each tree level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from errlens.llm import manifest
from errlens.llm.tables import settle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long"


def digest(*texts) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and the witness of every node."""
    witnesses, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for member in below[i]:
                    witnesses[member].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        nodes, below = [digest(*(nodes[i] for i in run)) for run in runs], [[m for i in run for m in below[i]] for run in runs]
    return nodes[0], witnesses


@pytest.fixture(scope="module")
def rows():
    many = [(i, "many", "en", None, f"text {i}", "own", 0) for i in range(4200)]
    few = [(5000 + i, f"host {i % 20}", None, i, "É" * i, "own", 0) for i in range(60)]
    odd = [(None, "odd", "en", 1, "A", "own", 0), (7000, None, "", 0, "", "own", 0), (7001, None, None, None, None, "own", 0),
           (7002, "", "en", 2, "B", "own", 0), (7002, "", "en", 2, "B", "own", 0), (7003, "odd", "en", 1, "long " * 100_000, "own", 0)]
    return many + few + odd


def test_roots_and_witnesses(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    written = settle(manifest.build_manifest(docs), "manifest")
    # Two documents change, one goes, one comes.
    changed = (docs.withColumn("text", F.when(F.col("doc_id").isin(17, 7003), F.upper("text")).otherwise(F.col("text")))
               .where("doc_id IS NULL OR doc_id <> 18").unionByName(spark.createDataFrame([(9000, "new", "", 0, "", "", 0)], COLUMNS)))
    found = sorted((tuple(r) for r in manifest.verify(written, changed).collect()), key=str)

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        members = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        trees.append((members, *climb([leaf(r) for r in members])))
    root, above = climb([tree[1] for tree in trees])
    want = []
    for (members, source_root, witnesses), upper in zip(trees, above):
        for row, witness in zip(members, witnesses):
            now = (*row[:4], row[4].upper()) if row[0] in (17, 7003) else row
            folded = leaf(now)
            for before, after in witness + upper:
                folded = digest(before, folded, after)
            folded = None if row[0] == 18 else folded
            proof = digest(*(text for pair in witness + upper for text in pair))
            want.append((row[0], leaf(row), source_root, root, proof, folded, folded == root))
    assert found == sorted(want, key=str)
    assert {r[0] for r in found if not r[-1]} == {17, 18, 7003}


def test_one_document_is_its_own_root(spark, rows):
    docs = spark.createDataFrame(rows[:1], COLUMNS)
    row = manifest.verify(manifest.build_manifest(docs), docs).first()
    assert row["leaf"] == row["source_root"] == row["root"] == row["folded_root"] == leaf(rows[0])


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert manifest.verify(manifest.build_manifest(docs), docs).isEmpty()
