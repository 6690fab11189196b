"""Best-fit packing of tokenised documents into fixed-length training sequences.

Only lengths matter for packing, and there are no more different lengths than
the capacity has tokens. The search therefore runs on the histogram of lengths,
which stays small however many documents there are: take the largest length
left, complete its sequence by branch and bound, and repeat that filling as
often as the histogram allows. A filling that still has room for another piece
is dominated and never considered; a branch ends when its waste can't beat the
best filling so far. The pieces then take their places by their rank among
pieces of equal length, which is counted in small shares on the executors.

Defined cases: a null text counts as empty and is one piece with the closing id
alone; documents longer than a sequence are cut into full pieces and a rest;
repeated rows are packed like any other; an empty table gives no rows; further
columns of the input are ignored.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, settle
from .workers import in_small_batches, map_batches, ship_package

CAPACITY = 4096
CLOSING_ID = 1
# Fillings looked at, or branches ended, for one sequence before the best so far is taken.
SEARCH_STEPS = 2_000
RANKED_SHARE = 50_000
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
PLAIN_WORD = re.compile(r"([^\W\d_]*)([!-&(-/:-@\[-`{-~]*)")


# --- tokens -----------------------------------------------------------------

def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b if b in shown else 256 + hidden.index(b) for b in range(256)}


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space, so that words
    between white space are independent; frequent words are remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        """Ids of lower-case letters alone, or of punctuation alone."""
        ids = self.parts.get(part)
        if ids is None:
            symbols = part.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.model.tokenize(symbols)], "<u4").tobytes()
            self.parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain and len(word) <= CACHED_LENGTH and (word.isascii() or unicodedata.is_normalized("NFC", word)):
            letters = plain[1].lower()
            # The final form of sigma and letters whose lower case isn't one letter take the general way.
            if not letters or (letters.isalpha() and plain[1].isalpha() and "Σ" not in plain[1]):
                return self._part(letters) + self._part(plain[2])
        return self._whole(word)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if "<|" in text:
            return self._whole(text)
        for cache in (self.words, self.parts):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        words, known = text.replace("\n", " ").split(" "), self.words
        new = set(words).difference(known)
        for word in new:
            known[word] = b"".join([self._word(w) for w in re.split(r"[\t-\r]", word) if w])
        ids = b"".join([known[word] for word in words])
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return ids


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker and file."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and token_ids
    (little-endian unsigned 32-bit) when ``keep_ids`` is set."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", token_ids binary" * keep_ids
    closing, width = np.array([CLOSING_ID], "<u4").tobytes(), 4 * capacity

    def pieces(batches):
        tokenizer = word_tokenizer(path)
        for batch in batches:
            for part in in_small_batches(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = tokenizer.encode(text) + closing
                    for piece, at in enumerate(range(0, len(ids), width)):
                        own = ids[at:at + width]
                        row = doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)
                        rows.append((*row, own) if keep_ids else row)
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[:len(columns)])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts, pieces, schema)


# --- fillings ---------------------------------------------------------------

def best_filling(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """Lengths, largest first, that leave the least of ``room`` empty.

    ``lengths`` ascends and holds what ``counts`` has left. Depth first, larger
    pieces first and as many as fit; the first filling found is the
    best-fit-decreasing one. Each step settles how many pieces of one length are
    taken, so the depth follows the number of different lengths. A branch ends
    when all pieces left to it can't bring its waste under the least so far.
    """
    # held[i]: tokens in all pieces of the i smallest lengths, as far as they matter.
    held = [0]
    for length in lengths:
        if held[-1] >= room:
            break
        held.append(held[-1] + length * counts[length])
    best, least_waste, steps = [], room + 1, 0
    chosen: list[tuple[int, int]] = []

    def complete(room: int, at: int) -> bool:
        """Fill with lengths up to the one at ``at``; True when the search can end."""
        nonlocal best, least_waste, steps
        at = min(at, bisect_right(lengths, room) - 1)
        if at < 0:
            steps += 1
            if room < least_waste:
                best, least_waste = chosen.copy(), room
        while at >= 0:
            length = lengths[at]
            for times in range(min(counts[length], room // length), 0, -1):
                if room - times * length - held[min(at, len(held) - 1)] >= least_waste:
                    # Fewer pieces, or only smaller ones, leave even more empty.
                    steps += 1
                    return steps >= SEARCH_STEPS
                chosen.append((length, times))
                done = complete(room - times * length, at - 1)
                chosen.pop()
                if done:
                    return True
            at -= 1
        return least_waste == 0 or steps >= SEARCH_STEPS

    complete(room, len(lengths) - 1)
    return [length for length, times in best for _ in range(times)]


def fillings(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences use each, for all pieces counted."""
    counts = {length: n for length, n in histogram.items() if n > 0}
    lengths, out = sorted(counts), []
    while lengths:
        largest = lengths[-1]
        counts[largest] -= 1
        filling = [largest, *best_filling(lengths, counts, capacity - largest)]
        counts[largest] += 1
        used = Counter(filling)
        times = min(counts[length] // n for length, n in used.items())
        for length, n in used.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
                del lengths[bisect_right(lengths, length) - 1]
        out.append((filling, times))
    return out


# --- places -----------------------------------------------------------------

def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces of 1 to ``capacity`` tokens.

    ``pieces`` must give the same rows whenever it is read, as a written table does.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    ship_package(pieces.sparkSession)
    runs, first_sequence, taken = [], 0, dict.fromkeys(histogram, 0)
    for filling, times in fillings(histogram, capacity):
        offset = 0
        for length in filling:
            runs.append((length, taken[length], first_sequence, offset))
            taken[length] += times
            offset += length
        first_sequence += times
    runs.sort()
    run_length, run_rank, run_sequence, run_offset = (np.array(c, np.int64) for c in zip(*runs or [(0, 0, 0, 0)]))
    run_starts = (run_length << 48) + run_rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        word_tokenizer.cache_clear()  # Python workers are used again, and would hold the words of the step before
        run = np.searchsorted(run_starts, (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": run_sequence[run] + rank.to_numpy() - run_rank[run],
                             "offset": run_offset[run]})

    shares = max(1, sum(histogram.values()) // RANKED_SHARE)
    tagged = (pieces.withColumn("_tag", F.monotonically_increasing_id())
              .withColumn("_share", F.pmod(F.xxhash64("_tag"), F.lit(shares))))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("_n"))
               .select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    own_rank = F.row_number().over(Window.partitionBy("length", "_share").orderBy("_tag")) - 1
    ranked = tagged.withColumn("_rank", own_rank).join(offsets, ["length", "_share"])
    return (ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack(settle(token_pieces(read_table(spark, tables_dir, "documents")), "token_pieces"))
