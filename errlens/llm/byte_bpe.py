"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a byte string exactly one token can come last in the
prefix's encoding. A table of those last tokens therefore holds the encodings of
all prefixes at once: bytes appended later only extend the table, and an edit
recomputes it from the edit up to the point where it agrees with the old table
again. A token may follow another when merging the two tokens' bytes in rank
order would leave the boundary between them in place.

Only vocabulary words that end with the prefix can come last. An automaton over the
vocabulary names them in one pass over the bytes, so a long string without any
white space costs little more than the same text in words.

Texts are first cut by a split pattern, and each match is encoded by itself.
Workers keep the ids of frequent words, so most text costs one look-up a word.

Defined cases: a null text counts as empty and has no tokens; strings that look
like special tokens are ordinary text; repeated rows and null ids pass through;
an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table
from .workers import in_small_batches, map_batches

# The split pattern published with the rank files. White space is the Unicode property, not Python's wider notion.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# No match runs from a visible character into white space, nor over a space that stands before a visible one.
WORD_START = regex.compile(r" (?=\P{White_Space})")
RARE_SPACE = regex.compile(r"[\0\t\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Most words, and pairs of neighbouring tokens, that a worker keeps: about 100 MB together.
CACHED_WORDS = 400_000
CACHED_PAIRS = 300_000
CACHED_LENGTH = 64


def read_words(path: str) -> list[bytes]:
    """The vocabulary's words by rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(word) for word, rank in map(bytes.split, f)}
    return [ranks.get(rank, b"") for rank in range(max(ranks) + 1)]


class Vocabulary:
    """Tokens by rank, and the two parts that merging made each of them from."""

    def __init__(self, path: str):
        self.words = read_words(path)
        self.ranks = {word: rank for rank, word in enumerate(self.words) if word}
        self.longest = max(map(len, self.ranks))
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.neighbours: dict[int, bool] = {}
        # Finds the vocabulary words that end at each byte, longest first. Bytes stand as characters of the same number.
        self.endings = ahocorasick.Automaton()
        for word, rank in self.ranks.items():
            self.endings.add_word(word.decode("latin-1"), (rank, len(word)))
        self.endings.make_automaton()
        for word, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            self.parts[rank] = (rank, rank)
            for cut in range(1, len(word)):
                pair = self.ranks.get(word[:cut]), self.ranks.get(word[cut:])
                if None not in pair and max(pair) < rank and self.may_follow(*pair):
                    self.parts[rank] = pair
                    self.merged[pair] = rank
                    break

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging by rank keeps the boundary between two neighbours.

        Undoes the merges of both tokens, latest first. The boundary falls when
        the pieces that touch it could have merged before the undone merge.
        """
        undone = len(self.words)
        while True:
            if self.merged.get((left, right), undone) < undone:
                return False
            left_parts, right_parts = self.parts[left], self.parts[right]
            left_whole, right_whole = left_parts[0] == left, right_parts[0] == right
            if left_whole and right_whole:
                return True
            if right_whole or (not left_whole and left > right):
                undone, left = left, left_parts[1]
            else:
                # Of equal merges the left one comes first, so the right one is undone before it.
                undone, right = right + 1, right_parts[0]

    def extend(self, last: list[int], data: bytes, until: int | None = None) -> list[int]:
        """Add to ``last`` the last token of each further prefix of ``data``.
        ``last[i]`` belongs to the prefix of ``i`` bytes; ``last[0]`` is -1."""
        neighbours, number = self.neighbours, len(self.words)
        if len(neighbours) > CACHED_PAIRS:
            neighbours.clear()
        # Earlier tokens can't end beyond the table, so the search begins one token's length before its end.
        offset = max(0, len(last) - self.longest)
        for at, (token, size) in self.endings.iter(data[offset:until].decode("latin-1")):
            end = offset + at + 1
            if end < len(last):
                continue
            if size < end:
                left = last[end - size]
                fits = neighbours.get(left * number + token)
                if fits is None:
                    fits = neighbours[left * number + token] = self.may_follow(left, token)
                if not fits:
                    continue
            last.append(token)
        return last

    def replace(self, last: list[int], data: bytes, start: int, stop: int, new: bytes) -> tuple[list[int], bytes]:
        """The table and the bytes after ``data[start:stop]`` became ``new``."""
        edited = data[:start] + new + data[stop:]
        table, shift = last[:start + 1], len(new) - (stop - start)
        steady = 0
        while len(table) <= len(edited):
            self.extend(table, edited, len(table))
            at = len(table) - 1
            same = at - shift > stop and table[at] == last[at - shift]
            steady = steady + 1 if same else 0
            if steady >= self.longest:
                return table + last[at - shift + 1:], edited
        return table, edited

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding of the whole string, read backwards from its table."""
        out, at = [], len(last) - 1
        while at > 0:
            out.append(last[at])
            at -= len(self.words[last[at]])
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        return self.encode_sorted([data])[0]

    def encode_sorted(self, strings: list[bytes]) -> list[list[int]]:
        """Encode sorted strings, each from the table of the prefix it shares with the one before."""
        out, last, before = [], [-1], b""
        for data in strings:
            whole = self.ranks.get(data)
            if whole is not None:
                out.append([whole])
                continue
            shared = 0
            for a, b in zip(data, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            out.append(self.tokens(self.extend(last, data)))
            before = data
        return out


class TextEncoder:
    """Ids of whole texts as little-endian 32-bit integers."""

    def __init__(self, path: str, pattern: str):
        self.vocabulary = Vocabulary(path)
        self.matches = regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        """Words that the split pattern never matches across."""
        single_spaces = not ("  " in text or " \n" in text or "\n " in text or "\n\n" in text
                             or text[-1:] in (" ", "\n") or RARE_SPACE.search(text))
        if single_spaces:
            return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        starts = [0, *(m.start() for m in WORD_START.finditer(text)), len(text)]
        return [text[a:b] for a, b in zip(starts, starts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        cut = [self._cut(text) for text in texts]
        new_words: set[str] = set()
        for words in cut:
            new_words.update(set(words).difference(self.words))
        matches = {word: self.matches(word) for word in new_words}
        new = sorted({piece.encode() for found in matches.values() for piece in found})
        pieces = {piece.decode(): pack(f"<{len(ids)}I", *ids) for piece, ids in zip(new, self.vocabulary.encode_sorted(new))}
        for word, found in matches.items():
            self.words[word] = b"".join(map(pieces.__getitem__, found))
        ids = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        for word in new_words:
            if len(word) > CACHED_LENGTH:
                del self.words[word]
        return ids


@lru_cache(maxsize=2)
def text_encoder(path: str, pattern: str) -> TextEncoder:
    """One encoder per Python worker and rank file."""
    return TextEncoder(path, pattern)


def _default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and token_ids (binary, little-endian unsigned 32-bit) per document."""
    path = ranks_path or _default_ranks()

    def encode(batches):
        encoder = text_encoder(path, pattern)
        for batch in batches:
            for part in in_small_batches(batch, "text"):
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                                 ["doc_id", "token_ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts, encode, "doc_id long, token_ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for. Other columns
    of ``encoded`` are doc_id and token_ids alone."""
    path = ranks_path or _default_ranks()

    def decode(batches):
        words = np.array(read_words(path), dtype=object)
        for batch in batches:
            for part in in_small_batches(batch, "token_ids"):
                texts = [b"".join(words[np.frombuffer(ids, "<u4")].tolist()) for ids in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("token_ids"),
                                                  pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"])

    return map_batches(encoded.select("doc_id", "token_ids"), decode, "doc_id long, token_ids binary, decoded binary")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    decoded from them: a changed digest shows a changed encoding, and the second
    equals the digest of the text itself."""
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents")))
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
