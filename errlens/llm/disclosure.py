"""Finding personal data, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A word near
such a value can disclose it even when the value is gone: a name that appears
with one address only. The corpus tells how much. For a value e and a word t that
stands near it, log(P(e|t) / P(e)) is what t reveals of the information
-log P(e) that e holds. Words that reveal at least DISCLOSED of it, on the
evidence of several different contexts, are personal data themselves, wherever
they stand: in the same text far from the value, or in a text without it.

Sanitised texts carry the kind in place of each value. A disclosing word is
generalised to the placeholder of words, and removed when it reveals all.

Defined cases: a null text counts as empty; copies of one context are one piece
of evidence and equal texts count once, so copies change nothing; values that
overlap are masked together; repeated rows are treated alike; an empty table
gives no rows; further columns pass through.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from hashlib import blake2b
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, settle, text_id
from .workers import in_small_batches, map_batches

KINDS = ("email", "ip", "card", "phone")
WORD_KINDS = ("word", "telltale")
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "word": "[WORD]", "telltale": ""}
NEAR_CHARS = 60
CONTEXTS = 3
DISCLOSED = 0.9
COUNTED_WORDS = 300_000
# Bits of the filters that tell every task which words or texts to look out for.
FILTER_BITS = 1 << 24

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The e-mail pattern [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ from the at sign on.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Runs of digits are taken whole, which finds the same matches without trying each digit as a start.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]{3,}")


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses by their at signs: each takes the longest local part that the one before leaves."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, str]]:
    """(start, kind's number, end) of every value, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


SPAN = "struct<start: long, kind: int, stop: long>"
VALUE = "struct<value: string, context: binary, words: array<string>>"
PLACE = "struct<word: string, start: long, stop: long>"


def _near(text: str, spans: list[tuple[int, int, str]]) -> list[dict]:
    """Each value with the words that stand near it and a digest of its context."""
    starts = [start for start, _, _ in spans]
    reach = list(accumulate((stop for _, _, stop in spans), max))  # how far the spans up to each one go

    def within_a_span(word: re.Match) -> bool:
        before = bisect_left(starts, word.end())
        return before > 0 and reach[before - 1] > word.start()

    out = []
    for start, _, stop in spans:
        low, high = max(0, start - NEAR_CHARS), min(len(text), stop + NEAR_CHARS)
        words = [m[0].lower() for m in WORD.finditer(text, low, high)
                 # Words cut by the window's edge are left out.
                 if (m.start() > low or low == 0) and (m.end() < high or high == len(text)) and not within_a_span(m)]
        context = blake2b("\n".join(words).encode(), digest_size=16).digest()
        out.append({"value": text[start:stop].lower(), "context": context, "words": words})
    return out


def _scan(batches):
    schema = pa.schema([("text_id", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64())]))),
                        ("near", pa.list_(pa.struct([("value", pa.string()), ("context", pa.binary()), ("words", pa.list_(pa.string()))])))])
    for batch in batches:
        for part in in_small_batches(batch, "text"):
            rows = []
            for text_id, text in zip(part.column("text_id").to_pylist(), part.column("text").to_pylist()):
                if spans := personal_data(text):
                    rows.append({"text_id": text_id, "near": _near(text, spans),
                                 "spans": [{"start": a, "kind": k, "stop": b} for a, k, b in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema)


def _filter_of(numbers: DataFrame, column: str) -> bytes:
    """A bit for every number in ``column``, by its rest; others can share a bit."""
    slot = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1
    parts = (numbers.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())  # FILTER_BITS at most
    bits = bytearray(FILTER_BITS // 8)
    for part in parts:
        at = (part["part"] - 1) * len(part["bits"])
        bits[at:at + len(part["bits"])] = part["bits"]
    return bytes(bits)


def _may_hold(bits: bytes, number: int) -> bool:
    slot = number % FILTER_BITS
    return bits[slot >> 3] >> (slot & 7) & 1 == 1


def _word_counts(copied: bytes):
    """How many texts hold each word, summed up per task as far as memory allows.
    Texts that may be stored several times keep their text_id, to count once."""
    def count(batches):
        counts: Counter[tuple[bytes | None, str]] = Counter()

        def rows():
            ids, words = zip(*counts) if counts else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(words, pa.string()),
                                               pa.array(counts.values(), pa.int64())], ["text_id", "word", "n"])

        for batch in batches:
            for part in in_small_batches(batch, "text"):
                for text_id, text in zip(part.column("text_id").to_pylist(), part.column("text").to_pylist()):
                    own = text_id if _may_hold(copied, crc32(text_id)) else None
                    counts.update({(own, word.lower()) for word in WORD.findall(text)})
                    if len(counts) > COUNTED_WORDS:
                        yield rows()
                        counts.clear()
        yield rows()
    return count


def disclosing_words(found: DataFrame, texts: DataFrame) -> DataFrame:
    """value, word and kind (word, or telltale when it reveals all) of the words that disclose a value."""
    near = found.select(F.explode("near").alias("near")).select("near.*")
    contexts = near.select("value", "context", F.array_distinct("words").alias("words")).dropDuplicates(["value", "context"])
    values = contexts.groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= CONTEXTS)
    together = (contexts.join(values, "value").select("value", "n_value", F.explode("words").alias("word"))
                .groupBy("value", "word").agg(F.first("n_value").alias("n_value"), F.count("*").alias("n_both"))
                .where(F.col("n_both") >= CONTEXTS))
    together = settle(together, "near_words")
    if together.isEmpty():
        return together.select("value", "word", F.lit("word").alias("kind"))
    copies = settle(texts.groupBy("text_id").agg(F.count("*").alias("copies")), "copies")
    n = copies.count()
    repeated = copies.where("copies > 1").select(F.crc32("text_id").alias("code"))
    counted = map_batches(texts, _word_counts(_filter_of(repeated, "code")), "text_id binary, word string, n long")
    once = F.when(F.col("text_id").isNull(), F.sum("n")).otherwise(1)
    counts = (counted.join(together.select("word").distinct(), "word", "left_semi").groupBy("text_id", "word").agg(once.alias("n"))
              .groupBy("word").agg(F.sum("n").alias("n_word")))
    share = F.least(F.lit(1.0), F.col("n_both") / F.col("n_word"))
    revealed = 1 + F.log(share) / F.log(F.lit(float(n + 1)) / F.col("n_value"))
    return (together.join(counts, "word").withColumn("revealed", revealed).where(F.col("revealed") >= DISCLOSED)
            .select("value", "word", F.when(F.col("revealed") >= 1, "telltale").otherwise("word").alias("kind")))


def _places(wanted: bytes):
    """Where the words of a filter stand in each text, outside of its values."""
    schema = pa.schema([("text_id", pa.binary()), ("places", pa.list_(pa.struct(
        [("word", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))])

    def find(batches):
        for batch in batches:
            for part in in_small_batches(batch, "text"):
                rows = []
                for text_id, text in zip(part.column("text_id").to_pylist(), part.column("text").to_pylist()):
                    held = {w for w in set(WORD.findall(text)) if _may_hold(wanted, crc32(w.lower().encode()))}
                    if not held:
                        continue
                    places, spans, at, covered = [], personal_data(text), 0, 0
                    for m in WORD.finditer(text):
                        while at < len(spans) and spans[at][0] < m.end():
                            covered = max(covered, spans[at][2])
                            at += 1
                        if m[0] in held and m.start() >= covered:
                            places.append({"word": m[0].lower(), "start": m.start(), "stop": m.end()})
                    if places:
                        rows.append({"text_id": text_id, "places": places})
                yield pa.RecordBatch.from_pylist(rows, schema)
    return find


def find_disclosures(docs: DataFrame) -> DataFrame:
    """text_id and spans (array of start, kind, stop; kinds
    number KINDS and then WORD_KINDS) of every text that holds personal data."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", text_id(F.col("text")))
    found = settle(map_batches(texts, _scan, f"text_id binary, spans array<{SPAN}>, near array<{VALUE}>").dropDuplicates(["text_id"]),
                   "personal_data")
    number = F.when(F.col("kind") == "word", len(KINDS)).otherwise(len(KINDS) + 1)
    words = settle(disclosing_words(found, texts).groupBy("word").agg(F.max(number).alias("kind")), "disclosing_words")
    if words.isEmpty():
        return found.select("text_id", F.array_sort("spans").alias("spans"))
    wanted = _filter_of(words.select(F.crc32(F.col("word").cast("binary")).alias("code")), "code")
    places = map_batches(texts, _places(wanted), f"text_id binary, places array<{PLACE}>").dropDuplicates(["text_id"])
    added = (places.select("text_id", F.explode("places").alias("p")).select("text_id", "p.*").join(words, "word")
             .groupBy("text_id").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("added")))
    none = F.array().cast(f"array<{SPAN}>")
    return found.join(added, "text_id", "full").select("text_id", F.array_sort(
        F.concat(F.coalesce("spans", none), F.coalesce("added", none))).alias("spans"))


def _masked(batches):
    """The last column holds the spans; the others are the document's."""
    masks = [MASKS[kind] for kind in KINDS + WORD_KINDS]
    for batch in batches:
        for part in in_small_batches(batch, "text"):
            texts, last = part.column("text").to_pylist(), part.num_columns - 1
            for i, spans in enumerate(part.column(last).to_pylist()):
                out, done = [], 0
                for span in spans or []:
                    if span["start"] >= done:
                        out += [texts[i][done:span["start"]], masks[span["kind"]]]
                    done = max(done, span["stop"])
                if spans:
                    texts[i] = "".join(out) + texts[i][done:]
            columns, names = part.columns[:last], part.schema.names[:last]
            columns[names.index("text")] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing words masked in their texts."""
    marked = (docs.select(F.struct(*docs.columns).alias("row"), text_id(F.col("text")).alias("text_id"))
              .join(find_disclosures(docs), "text_id", "left").select("row.*", "spans"))
    return map_batches(marked, _masked, docs._jdf.schema().toDDL())


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of where the
    patterns matched, and all spans with those of disclosing words."""
    docs = read_table(spark, tables_dir, "documents")
    names = F.array(*map(F.lit, KINDS + WORD_KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
    found = settle(find_disclosures(docs), "disclosures")
    rows = (docs.select("doc_id", text_id(F.coalesce("text", F.lit(""))).alias("text_id")).join(found, "text_id", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return rows.select("doc_id", *map(count, range(len(KINDS))),
                       F.sha2(written(F.filter("spans", lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"),
                       written(F.col("spans")).alias("spans"))
