"""Removing lines that recur across documents, recognised by their templates.

Lines are parsed like log messages in a tree of fixed depth: first by their
number of words, then by their leading words, in which words with digits count
as variable fields. A leaf holds a template for the rest of the line: all its
words with digits left open, or one end of the line with the other end open, so
that a line with a name or phrase filled in still meets its siblings. A line
that is mostly variable fields has no template.

A template that enough different texts hold is boilerplate and its lines go,
however much of a text they are. Copied documents are told apart by lines that
recur together: where the lines that the same texts hold are usually most of
those texts, the texts are copies of each other. They keep their lines, for
de-duplication to judge, but for those that enough other texts hold too.

A line of LONG_WORDS words or more is too long to recur by chance: it goes as
soon as two texts hold it that are not alike. Texts are alike when they have
most of their word pairs in common, by a sketch of each text's pairs.

Defined cases: a null text stays null; lines of fewer than MIN_WORDS words and
empty lines always stay; equal texts count once, however often they are stored;
a line repeated inside one text counts once; an empty table gives no rows;
further columns pass through.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, settle, text_id
from .workers import in_small_batches, map_batches

MIN_WORDS = 4
LEADING_WORDS = 2
# A template with an open end needs this many words that are fixed.
FIXED_WORDS = 6
MIN_TEXTS = 5
HOST_SHARE = 0.5
LONG_WORDS = 50
SKETCH_PAIRS = 32
DIGIT = re.compile(r"\d")
VARIABLE = re.compile(r"\S*\d\S*")


def templates(line: str) -> list[int]:
    """Keys of the leaves that a line can belong to."""
    words = (VARIABLE.sub("<*>", line) if DIGIT.search(line) else line).split()
    if len(words) < MIN_WORDS:
        return []
    branch = [str(len(words)), *words[:LEADING_WORDS]]
    end = -(-2 * len(words) // 3)
    constant = lambda part: len(part) - part.count("<*>")
    leaves = [["all", *words]] if 2 * constant(words) >= len(words) else []
    leaves += [[name, *part] for name, part in (("head", words[:end]), ("tail", words[-end:])) if constant(part) >= FIXED_WORDS]
    return [int.from_bytes(blake2b("\n".join(branch + leaf).encode(), digest_size=8).digest(), signed=True) for leaf in leaves]


def sketch(text: str) -> list[int]:
    """The least hashes of the text's pairs of words: alike texts have most of them in common."""
    codes = np.fromiter(map(crc32, text.encode("utf-8", "replace").split()), "uint64")
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return (np.unique(pairs)[:SKETCH_PAIRS] >> np.uint64(1)).tolist()


def _parse(batches):
    names = ["text_id", "line", "share", "templates", "long", "sketch"]
    kinds = [pa.binary(), pa.int32(), pa.float64(), pa.list_(pa.int64()), pa.bool_(), pa.list_(pa.int64())]
    for batch in batches:
        for part in in_small_batches(batch, "text"):
            rows = []
            for key, text in zip(part.column("text_id").to_pylist(), part.column("text").to_pylist()):
                sketched = False
                for number, line in enumerate(text.split("\n")):
                    if keys := templates(line):
                        long = len(line) >= 2 * LONG_WORDS - 1 and len(line.split()) >= LONG_WORDS
                        rows.append((key, number, len(line) / len(text), keys, long, None if sketched or not long else sketch(text)))
                        sketched = sketched or long
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)


def _long_passages(lines: DataFrame) -> DataFrame:
    """text_id and line of the long lines that texts unlike each other hold.

    A text's sketch is with its first long line, and only texts that share a
    template are compared. Alike texts begin their sketches with the same hashes,
    so the first and the last sketch in order are of unlike texts if any two are."""
    held = lines.where("long").select("text_id", "line", F.explode("templates").alias("template"))
    shared = held.groupBy("template").agg(F.min(F.xxhash64("text_id")).alias("low"), F.max(F.xxhash64("text_id")).alias("high")).where("low < high")
    held = settle(held.join(shared.select("template"), "template").distinct(), "shared_passages")
    sketches = lines.where("sketch IS NOT NULL").dropDuplicates(["text_id"]).select("text_id", "sketch")
    ends = (held.select("text_id", "template").distinct().join(sketches, "text_id")
            .groupBy("template").agg(F.min("sketch").alias("low"), F.max("sketch").alias("high")))
    unlike = 2 * F.size(F.array_intersect("low", "high")) < F.least(F.size("low"), F.size("high"))
    return held.join(ends.where(unlike).select("template"), "template").select("text_id", "line")


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """text_id (as ``tables.text_id`` gives it) and lines, the numbers from 0 of its lines to drop."""
    texts = docs.where("text IS NOT NULL").select(text_id("text").alias("text_id"), "text")
    lines = settle(map_batches(texts, _parse, "text_id binary, line int, share double, templates array<long>, long boolean, sketch array<long>"), "lines")
    leaves = lines.select("text_id", "line", "share", F.explode("templates").alias("template"))
    # The least hash of a text marks the texts that hold a template: lines of the same texts have the same mark.
    recurring = (leaves.groupBy("template", "text_id").agg(F.lit(1).alias("held")).groupBy("template")
                 .agg(F.count("*").alias("texts"), F.min(F.xxhash64("text_id")).alias("mark")).where(F.col("texts") >= MIN_TEXTS))
    found = settle(leaves.join(recurring, "template").groupBy("text_id", "line")
                   .agg(F.first("share").alias("share"), F.max(F.struct("texts", "mark")).alias("held"))
                   .select("text_id", "line", "share", "held.*"), "recurring_lines")
    together = found.groupBy("text_id", "mark").agg(F.sum("share").alias("share"))
    copied = (together.groupBy("mark").agg(F.avg("share").alias("usual"), F.count("*").alias("copies"))
              .where(F.col("usual") > HOST_SHARE).select("mark", "copies"))
    copies = together.where(F.col("share") > HOST_SHARE).join(copied, "mark").select("text_id", "copies")
    dropped = found.join(copies, "text_id", "left").where(F.col("copies").isNull() | (F.col("texts") >= F.col("copies") + MIN_TEXTS))
    return (dropped.select("text_id", "line").union(_long_passages(lines)).groupBy("text_id").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents without recurring lines."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_id("text").alias("text_id"))
    kept = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.array_contains("lines", i)), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(kept)
    return rows.join(boilerplate_lines(docs), "text_id", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))
