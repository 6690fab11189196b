"""Fill-in-the-middle training texts from seekable compressed frames.

Texts are stored as independent zstandard frames of bounded size, each with the
number of units (a run of ASCII letters, or any other single character) and
characters it holds and the number of units before it. A document is cut between
units: the counts name the frames that hold the two cuts, and only these are
decompressed. All other frames move into the output as they are. Frames in a row
are a zstandard stream, so any zstandard reader can read an output, and digests
are taken frame by frame.

Where the cuts lie, and which of three forms a document takes, follows from a
digest of its id, so a repeated run gives the same texts:

* psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* plain: the text as it is

Defined cases: a null text counts as empty; empty texts, and texts that hold a
marker themselves, stay plain; a null id is drawn like an empty one; repeated rows are
cut alike; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, settle
from .workers import in_small_batches, map_batches

MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
FRAME_BYTES = 1 << 18
# Per cent of the documents that stay plain, and of the others those that begin with their suffix.
PLAIN = 10
SUFFIX_FIRST = 20

FRAMES = "array<struct<data: binary, before: long, units: long, chars: long>>"


def _first_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a character."""
    return (data & 0xC0) != 0x80


def _unit_starts(data: np.ndarray, after_letter: bool) -> np.ndarray:
    """Which bytes begin a unit; ``after_letter`` says whether a letter comes before ``data``."""
    letter = ((data | 32) - np.uint8(97)) < 26
    continues = np.concatenate(([after_letter], letter[:-1]))
    return np.where(letter, ~continues, _first_bytes(data))


def frames_of(text: bytes, size: int = FRAME_BYTES) -> list[dict]:
    """UTF-8 text as frames of at most ``size`` bytes, cut between characters."""
    frames, start, before, after_letter = [], 0, 0, False
    compress = zstandard.ZstdCompressor(level=1).compress
    while start < len(text):
        stop = min(len(text), start + size)
        while stop < len(text) and text[stop] & 0xC0 == 0x80:
            stop -= 1
        part = text[start:stop]
        data = np.frombuffer(part, np.uint8)
        units = int(_unit_starts(data, after_letter).sum())
        frames.append({"data": compress(part), "before": before, "units": units, "chars": int(_first_bytes(data).sum())})
        start, before, after_letter = stop, before + units, part[-1:].isalpha()
    return frames


class Cut:
    """A place between two units: the frame that holds it, and the bytes of that frame on both sides."""

    def __init__(self, frames: list[dict], unit: int):
        self.frame = next((i for i, f in enumerate(frames) if unit < f["before"] + f["units"]), len(frames))
        self.left = self.right = b""
        if self.frame < len(frames):
            frame = frames[self.frame]
            data = zstandard.decompress(frame["data"])
            # The first letters can belong to a unit of the frame before, which counted it.
            starts = np.flatnonzero(_unit_starts(np.frombuffer(data, np.uint8), False))[-frame["units"]:]
            at = int(starts[unit - frame["before"]])
            self.left, self.right = data[:at], data[at:]


def _between(frames: list[dict], start: Cut, stop: Cut) -> tuple[list[bytes], int]:
    """The frames from one cut to a later one, and the characters in them."""
    if start.frame == stop.frame:
        whole, ends = [], [start.right[:len(start.right) - len(stop.right)]]
    else:
        whole, ends = frames[start.frame + 1:stop.frame], [start.right, stop.left]
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = [compress(end) if end else b"" for end in ends]
    chars = sum(f["chars"] for f in whole) + sum(len(end.decode()) for end in ends)
    return [part for part in (parts[0], *(f["data"] for f in whole), *parts[1:]) if part], chars


def draw(doc_id: int | None, seed: str = "1") -> list[int]:
    """Four numbers below 2^32 that belong to a document."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def transform(frames: list[dict], marked: bool, numbers: list[int]) -> dict:
    """Form, characters of prefix and middle, and output frames of one text."""
    n = frames[-1]["before"] + frames[-1]["units"] if frames else 0
    if not n or marked or numbers[2] % 100 >= 100 - PLAIN:
        return {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": [f["data"] for f in frames]}
    form = "spm" if numbers[3] % 100 < SUFFIX_FIRST else "psm"
    first, second = sorted(number % (n + 1) for number in numbers[:2])
    cuts = [Cut(frames, 0), Cut(frames, first), Cut(frames, second), Cut(frames, n)]
    parts = {name: _between(frames, a, b) for name, a, b in zip(("prefix", "middle", "suffix"), cuts, cuts[1:])}
    output = [frame for name in ORDERS[form] for frame in (zstandard.compress(MARKERS[name]), *parts[name][0])]
    return {"n": n, "form": form, "prefix_chars": parts["prefix"][1], "middle_chars": parts["middle"][1], "output": output}


def _slice(frames: list[bytes], start: int, stop: int) -> Iterator[bytes]:
    """The bytes ``start`` to ``stop`` of a stream, from the frames that hold them."""
    at = 0
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if at < stop and at + size > start:
            yield zstandard.decompress(frame)[max(0, start - at):stop - at]
        at += size


def restore(output: list[bytes], form: str) -> Iterator[bytes]:
    """The text in order, in pieces, from an output and its form alone."""
    if form == "plain":
        yield from map(zstandard.decompress, output)
        return
    order, found, at, data = ORDERS[form], [], 0, b""  # data begins at byte ``at``
    for frame in output:
        data += zstandard.decompress(frame)
        done = 0
        while len(found) < 3 and (marker := data.find(MARKERS[order[len(found)]], done)) >= 0:
            found.append(at + marker)
            done = marker + 3
        done = max(done, len(data) - 2)  # a marker can lie across frames
        at, data = at + done, data[done:]
    parts = {name: (a + 3, b) for name, a, b in zip(order, found, [*found[1:], at + len(data)])}
    for name in ("prefix", "middle", "suffix"):
        yield from _slice(output, *parts[name])


def store_frames(docs: DataFrame) -> DataFrame:
    """doc_id, marked (whether the text holds a marker) and frames of every text."""
    schema = pa.schema([("doc_id", pa.int64()), ("marked", pa.bool_()), ("frames", pa.list_(pa.struct(
        [("data", pa.binary()), ("before", pa.int64()), ("units", pa.int64()), ("chars", pa.int64())])))])

    def cut(batches):
        for batch in batches:
            for part in in_small_batches(batch, "text"):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                marked = [any(marker in text for marker in MARKERS.values()) for text in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(marked, pa.bool_()), pa.array(
                    map(frames_of, texts), schema.field("frames").type)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts, cut, f"doc_id long, marked boolean, frames {FRAMES}")


def fill_in_middle(stored: DataFrame, seed: str = "1") -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output (frames) of stored texts."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))])

    def rows(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": row["doc_id"], **transform(row["frames"], row["marked"], draw(row["doc_id"], seed))}
                     for row in batch.slice(start, 256).to_pylist()], schema)

    return map_batches(stored.select("doc_id", "marked", "frames"), rows,
                       "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def training_texts(transformed: DataFrame) -> DataFrame:
    """doc_id, form and text of the outputs, decompressed."""
    def rows(batches):
        for batch in batches:
            for i in range(batch.num_rows):  # one text at a time, as texts may be long
                row = batch.slice(i, 1)
                text = b"".join(map(zstandard.decompress, row.column("output").to_pylist()[0]))
                yield pa.RecordBatch.from_arrays([row.column("doc_id"), row.column("form"), pa.array([text.decode()])],
                                                 ["doc_id", "form", "text"])

    return map_batches(transformed.select("doc_id", "form", "output"), rows, "doc_id long, form string, text string")


def _digest(pieces: Iterable[bytes]) -> str:
    digest = sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def with_digests(transformed: DataFrame) -> DataFrame:
    """The rows with digests of their output, and of the text restored from it, in place of the output."""
    def rows(batches):
        for batch in batches:
            forms, outputs = batch.column("form").to_pylist(), batch.column("output")
            written, restored = [], []
            for i, form in enumerate(forms):
                output = outputs[i].as_py()
                written.append(_digest(map(zstandard.decompress, output)))
                restored.append(_digest(restore(output, form)))
            yield (batch.drop_columns(["output"]).append_column("output_sha256", pa.array(written, pa.string()))
                   .append_column("restored_sha256", pa.array(restored, pa.string())))

    return map_batches(transformed, rows, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                          "output_sha256 string, restored_sha256 string")


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and ordered for fill-in-the-middle training, with
    digests of the training text and of the document restored from it."""
    stored = settle(store_frames(read_table(spark, tables_dir, "documents")), "frames")
    return with_digests(fill_in_middle(stored))
