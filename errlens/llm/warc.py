"""Writing page captures as WARC archives and assembling them again on reading.

Every capture becomes three records: the request, the response (or a revisit
that points to an earlier equal payload) and metadata. Request and metadata name
the response they belong to in ``WARC-Concurrent-To``. The reader parses records
by their stated length and joins the three over that identifier into one nested
row per capture.

Archives are plain gzip files, written and read by Spark's text source with the
blank lines between WARC records as separator. A gzip file is never split, so
each task reads whole records, one at a time, and the largest record bounds its
memory.

Defined cases: a null payload counts as empty; a null url is recorded as empty;
of equal payloads the largest page_id keeps the payload, null ids last; repeated
rows are captures of their own; an empty table gives no rows; further columns of
the input are ignored.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from errlens.session import new_run_dir

from .tables import read_table, settle
from .workers import map_batches

BREAK = "\r\n\r\n"
RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK
BATCH_BYTES = 4 << 20
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: every 5 hexadecimal digits make 4."""
    hexadecimal = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), BASE32_DIGITS, BASE32_LETTERS)


def _record(kind: str, record_id: Column, headers: list[Column], content_type: str, block: Column) -> Column:
    """A record without the two line breaks that end it."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
             F.lit("WARC-Date: 1970-01-01T00:00:00Z"), *headers, F.lit(f"Content-Type: {content_type}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BREAK), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one capture per row of ``pages`` (page_id, url, html) to ``path``."""
    html = F.coalesce("html", F.lit(""))
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"), html.alias("html"), F.sha2(html, 256).alias("content"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
        # The same rows of a table get the same numbers in every scan.
        F.monotonically_increasing_id().alias("capture"))
    kept = captures.groupBy("content").agg(F.max(F.struct("page_id", "capture")).alias("kept"))
    linked = captures.join(kept.select("content", F.col("kept.capture").alias("kept")), "content")

    name = lambda kind, number: F.concat(F.lit(f"<urn:capture:{kind}:"), number.cast("string"), F.lit(">"))
    own, target = name("payload", F.col("capture")), F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    with_it = F.concat(F.lit("WARC-Concurrent-To: "), own)
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("html")))
    exchange = "application/http; msgtype="
    request = _record("request", name("request", F.col("capture")), [target, with_it], exchange + "request",
                      F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{BREAK}")))
    response = _record("response", own, [target, digest], exchange + "response",
                       F.concat(F.lit(RESPONSE_HEAD), F.col("html")))
    revisit = _record("revisit", own, [target, digest, F.concat(F.lit("WARC-Refers-To: "), name("payload", F.col("kept")))],
                      exchange + "response", F.lit(RESPONSE_HEAD))
    metadata = _record("metadata", name("metadata", F.col("capture")), [with_it], "application/warc-fields",
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    payload_record = F.when(F.col("capture") == F.col("kept"), response).otherwise(revisit)
    (linked.select(F.explode(F.array(request, payload_record, metadata)).alias("value"))
     .write.option("lineSep", BREAK).option("compression", "gzip").text(path))


def _records(chunks):
    """Headers and block of each record of a stream cut at its double line breaks."""
    stream, header, end = bytearray(), None, 0
    for chunk in chunks:
        stream += chunk
        stream += BREAK.encode()
        while stream:
            if header is None:
                head = stream.index(BREAK.encode())
                lines = stream[:head].decode().split("\r\n")
                header = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
                start = head + len(BREAK)
                end = start + int(header["content-length"])
            if len(stream) < end + len(BREAK):
                break
            yield header, bytes(stream[start:end])
            del stream[:end + len(BREAK)]
            header = None


RECORD_COLUMNS = {"warc_type": pa.string(), "record_id": pa.string(), "concurrent_to": pa.string(),
                  "refers_to": pa.string(), "target_uri": pa.string(), "payload_bytes": pa.int64(),
                  "payload_digest": pa.string(), "payload": pa.binary()}


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record. The digest of a response is taken from its payload,
    that of a revisit from its header. Without payloads, only metadata keep theirs."""
    names = list(RECORD_COLUMNS)

    def parse(batches):
        rows, size = [], 0
        chunks = (value.as_py() for batch in batches for value in batch.column(0))
        for header, block in _records(chunks):
            kind = header["warc-type"]
            payload = block if kind == "metadata" else block.partition(BREAK.encode())[2]
            digest = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
            if kind == "response":
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            rows.append((kind, header["warc-record-id"], header.get("warc-concurrent-to"), header.get("warc-refers-to"),
                         header.get("warc-target-uri"), len(payload), digest,
                         payload if with_payload or kind == "metadata" else None))
            size += len(block)
            if size >= BATCH_BYTES or len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(RECORD_COLUMNS))
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(RECORD_COLUMNS))

    lines = spark.read.option("lineSep", BREAK).text(path).select(F.col("value").cast("binary"))
    return map_batches(lines, parse, "warc_type string, record_id string, concurrent_to string, refers_to string, "
                                   "target_uri string, payload_bytes long, payload_digest string, payload binary")


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, and the structs request, response
    (a response or revisit record) and metadata; a missing record is null."""
    fields = [c for c in records.columns if c != "concurrent_to"]
    part = lambda name, *kinds: records.where(F.col("warc_type").isin(*kinds)).select(
        F.coalesce("concurrent_to", "record_id").alias("capture_id"), F.struct(*fields).alias(name))
    return (part("response", "response", "revisit").join(part("request", "request"), "capture_id", "left")
            .join(part("metadata", "metadata"), "capture_id", "left"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell for each page what
    its record holds and, for a revisit, which page holds the payload."""
    path = new_run_dir(spark, "warc_archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    captures = settle(assemble(read_records(spark, path, with_payload=False)).select(
        "capture_id", "response.*", F.col("metadata.payload").cast("string").alias("fields")).select(
        "capture_id", "warc_type", "refers_to", "payload_bytes", "payload_digest",
        F.regexp_extract("fields", r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id")), "warc_captures")
    kept = captures.where("warc_type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("kept_page"), F.col("payload_bytes").alias("kept_bytes"))
    return captures.join(kept, "refers_to", "left").select(
        "page_id", F.coalesce("kept_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest",
        F.col("warc_type").alias("record_type"), F.col("kept_page").alias("refers_to"))
