"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments where the tokenizer's split pattern always cuts:
before a space that a visible character follows. A segment tree holds the token
count of every segment and the sums above them, and beside it the segments'
lengths. An edit encodes only the segments it touches, with the one before them
when the edit removed the cut between the two, and updates the sums on the way up.

Defined cases: a null text counts as empty with no tokens; null edits change
nothing; edits give positions in the original text, are clipped to it, and one
that begins inside an earlier one is left out; repeated rows are counted like
any other; an empty table gives no rows; further columns pass through.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_bpe import SPLIT_PATTERN, WORD_START
from .workers import in_small_batches, map_batches

SEGMENT_CHARS = 512


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
    # The library's own white-space class is the Unicode property already.
    pattern = SPLIT_PATTERN.replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s").replace(
        r"\P{White_Space}", r"\S")
    return tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def segments(text: str) -> list[str]:
    """Pieces of at least SEGMENT_CHARS that are encoded independently."""
    out, start = [], 0
    while cut := WORD_START.search(text, start + SEGMENT_CHARS):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def tree(leaves: list[int]) -> list[int]:
    """Sums in heap order: the root at 1, the children of i at 2i and 2i + 1."""
    size = 1 << (len(leaves) - 1).bit_length()
    sums = [0] * size + leaves + [0] * (size - len(leaves))
    for i in range(size - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return sums


def update(sums: list[int], leaf: int, value: int) -> None:
    at = len(sums) // 2 + leaf
    change = value - sums[at]
    while at:
        sums[at] += change
        at //= 2


def locate(sums: list[int], position: int) -> tuple[int, int]:
    """The leaf that holds a position, and where that leaf begins."""
    at, start = 1, 0
    while at < len(sums) // 2:
        at *= 2
        if position >= start + sums[at] and sums[at + 1]:
            start += sums[at]
            at += 1
    return at - len(sums) // 2, start


def apply_edit(text: str, tokens: list[int], chars: list[int], start: int, stop: int, new: str, count) -> tuple[str, int]:
    """The edited text and the number of characters encoded for it; both trees are updated."""
    first, begin = locate(chars, start)
    last, last_begin = locate(chars, max(start, stop - 1))
    leaves = len(chars) // 2
    end = last_begin + chars[leaves + last]
    region = text[begin:start] + new + text[stop:end]
    while begin and not WORD_START.match(region):
        first, begin_before = locate(chars, begin - 1)
        region = text[begin_before:begin] + region
        begin = begin_before
    for leaf in range(first, last + 1):
        update(tokens, leaf, count(region) if leaf == first else 0)
        update(chars, leaf, len(region) if leaf == first else 0)
    return text[:start] + new + text[stop:], len(region)


def token_trees(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Adds token_tree and char_tree to documents; element 1 of token_tree is the document's count."""
    path = _ranks_path(ranks_path)

    def build(batches):
        encode = _tokenizer(path).encode_ordinary
        for batch in batches:
            for part in in_small_batches(batch, "text"):
                cut = [segments(text) for text in part.column("text").to_pylist()]
                tokens = pa.array([tree([len(encode(s)) for s in own]) for own in cut], pa.list_(pa.int64()))
                chars = pa.array([tree([len(s) for s in own]) for own in cut], pa.list_(pa.int64()))
                yield part.append_column("token_tree", tokens).append_column("char_tree", chars)

    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    return map_batches(texts, build, f"{texts._jdf.schema().toDDL()}, token_tree array<bigint>, char_tree array<bigint>")


def recount_after_edits(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Apply ``edits`` (array of start, stop, new) to documents with their trees.

    Returns doc_id, the new text and trees, n_tokens before and n_tokens_edited
    after the edits, and chars_encoded, the work that the edits took.
    """
    path = _ranks_path(ranks_path)
    schema = ("doc_id long, text string, token_tree array<long>, char_tree array<long>, "
              "n_tokens long, n_tokens_edited long, chars_encoded long")

    def edit(batches):
        encode = _tokenizer(path).encode_ordinary
        for batch in batches:
            for part in in_small_batches(batch, "text"):
                rows = []
                for doc_id, text, tokens, chars, edits in zip(*(part.column(c).to_pylist() for c in
                                                                ("doc_id", "text", "token_tree", "char_tree", "edits"))):
                    before, encoded, free, wanted = tokens[1], 0, 0, []
                    for e in sorted((e for e in edits or [] if e), key=lambda e: (e["start"], e["stop"])):
                        start = min(max(e["start"], 0), len(text))
                        stop = min(max(e["stop"], start), len(text))
                        if start >= free:
                            wanted.append((start, stop, e["new"] or ""))
                            free = stop
                    for start, stop, new in reversed(wanted):
                        text, work = apply_edit(text, tokens, chars, start, stop, new, lambda s: len(encode(s)))
                        encoded += work
                    rows.append((doc_id, text, tokens, chars, before, tokens[1], encoded))
                kinds = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.int64()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 [c.split()[0] for c in schema.split(", ")])

    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "token_tree", "char_tree", "edits")
    return map_batches(known, edit, schema)
