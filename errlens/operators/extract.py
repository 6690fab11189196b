"""Error files to occurrence records: name rules, capped text, stack, location,
fingerprint and headline.

Each file of an error directory describes one error. Its base name gives the
incident code, its modification time the event time, the first meaningful line
the headline, and the text before the request dump the stack trace, whose
SHA-256 groups identical errors into error types.

All steps are one projection over the ``raw_files`` shape
(``path, mtime, length, content, file_id``), so they fuse into one codegen
stage after the scan and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errlens.functions import text as tx
from errlens.functions.times import trunc_seconds

# A base name qualifies when it is all digits, starts with 'error_' and a
# digit, or ends in '.error' or '.log' (case-sensitive).
QUALIFYING_NAME = r"(?s)^(?:[0-9]+|error_[0-9].*|.*\.error|.*\.log)$"

# One trailing '.log' in any case is dropped from the base name to form the code.
LOG_SUFFIX = r"(?i)\.log\z"

# Request-dump markers, tried in this order (not by position).
REQUEST_MARKERS = ["-- GET Data --", "-- POST Data --", "-- Files --", "-- Cookies --"]

# Failing source location: the first pattern (ignoring case) wins over the
# second; '.' does not cross a line feed. The second pattern is anchored at the
# start of a non-blank run, which finds the same leftmost match without
# retrying inside long tokens.
LOCATION_PATTERNS = [
    r"(?id)(?:#\d+\s+.*?in\s+|Error in\s+)(\S+\.php):(\d+)",
    r"(?d)(?<!\S)(\S+\.php):(\d+)",
]

# A line is skipped for the headline when, trimmed, it is empty or '0'. The
# skipped lines are never given back, so any number of them needs no stack.
_HEADLINE = r"^(?:[ \t\r\x00\x0B]*0?[ \t\r\x00\x0B]*\n)*+([^\n]*)"

FILE_SEVERITY = "error"
FILE_CONTEXT = "error_file"


def qualifies(path) -> Column:
    return tx.base_name(path).rlike(QUALIFYING_NAME)


def code_of(path) -> Column:
    """Incident code: base name less one trailing '.log' in any case."""
    return F.regexp_replace(tx.base_name(path), LOG_SUFFIX, "")


def file_identity(file_id, mtime) -> Column:
    """File-system identity, or the mtime as text when none is known."""
    return F.coalesce(tx.col_of(file_id), F.date_format(tx.col_of(mtime), "yyyy-MM-dd HH:mm:ss"))


def scan_error_files(raw: DataFrame) -> DataFrame:
    """Qualifying error files with their code, time, size and identity."""
    return (raw.filter(qualifies("path"))
            .select("path", code_of("path").alias("code"), "mtime", "length", "file_id"))


def cap_content(raw: DataFrame, max_bytes: int = tx.CONTENT_CAP_BYTES) -> DataFrame:
    """Keep the first ``max_bytes`` bytes of each file; the cut may split a character."""
    capped = tx.cap_bytes("content", max_bytes)
    return raw.select(
        "path",
        capped.alias("content"),
        F.octet_length(capped).cast("long").alias("capped_length"),
        F.when(F.col("content").isNotNull(), F.octet_length("content") > max_bytes).alias("was_capped"),
    )


def capped_text(content="content", max_bytes: int = tx.CONTENT_CAP_BYTES) -> Column:
    """The capped content read as UTF-8 with invalid bytes replaced."""
    return tx.decode_utf8(tx.cap_bytes(content, max_bytes))


def strip_request_data(text) -> tuple[Column, Column]:
    """(stack, marker): trimmed text before the first marker present, tried in list order."""
    text = tx.col_of(text)
    cut = None
    used = None
    for m in REQUEST_MARKERS:
        present = F.instr(text, m) > 0
        head = F.substring_index(text, m, 1)
        cut = F.when(present, head) if cut is None else cut.when(present, head)
        used = F.when(present, F.lit(m)) if used is None else used.when(present, F.lit(m))
    return tx.php_trim(cut.otherwise(text)), used


def locate_source(text) -> tuple[Column, Column]:
    """(file, line) from the leftmost match of the first pattern that matches."""
    text = tx.col_of(text)
    files, lines = [], []
    for pat in LOCATION_PATTERNS:
        files.append(tx.nonblank(F.regexp_extract(text, pat, 1)))
        lines.append(tx.nonblank(F.regexp_extract(text, pat, 2)))
    hit_first = files[0].isNotNull()
    file = F.when(hit_first, files[0]).otherwise(files[1])
    digits = F.when(hit_first, lines[0]).otherwise(lines[1])
    return file, digits.try_cast("int")


def fingerprint(stack) -> Column:
    """Lowercase hex SHA-256 of the stack's UTF-8 bytes; nothing normalised."""
    return F.sha2(tx.col_of(stack), 256)


def headline(text, code) -> Column:
    """First LF-separated line that, trimmed, is neither empty nor '0'; else 'Error <code>'."""
    first = tx.php_trim(F.regexp_extract(tx.col_of(text), _HEADLINE, 1))
    return F.when((first == "") | (first == "0"), F.concat(F.lit("Error "), tx.col_of(code))).otherwise(first)


def is_empty_content(content) -> Column:
    """Content that is empty or exactly '0' yields no record."""
    c = tx.col_of(content)
    return (F.octet_length(c) == 0) | (c == F.lit(b"0"))


def readable_files(raw: DataFrame) -> DataFrame:
    """Qualifying files that have a time and anything in them."""
    return (raw.filter(qualifies("path") & F.col("mtime").isNotNull() & F.col("content").isNotNull())
            .filter(~is_empty_content("content")))


def parse_error_files(raw: DataFrame, max_bytes: int = tx.CONTENT_CAP_BYTES) -> DataFrame:
    """One occurrence record per non-empty qualifying file.

    Output: ``path, code, ts, severity, message, stack, file, line,
    fingerprint`` plus ``mtime`` and ``base`` for ordering.
    """
    with_text = readable_files(raw).select(
        "path", "mtime",
        tx.base_name("path").alias("base"),
        code_of("path").alias("code"),
        capped_text("content", max_bytes).alias("_text"),
    )
    stack, _ = strip_request_data("_text")
    file, line = locate_source("_text")
    out = with_text.select(
        "path",
        "code",
        trunc_seconds("mtime").alias("ts"),
        F.lit(FILE_SEVERITY).alias("severity"),
        headline("_text", "code").alias("message"),
        stack.alias("stack"),
        file.alias("file"),
        line.alias("line"),
        "mtime",
        "base",
    )
    return out.withColumn("fingerprint", fingerprint("stack"))


def import_order() -> list[Column]:
    """Newest mtime first, ties by base name, then path for a total order."""
    return [F.col("mtime").desc(), F.col("base").asc(), F.col("path").asc()]
