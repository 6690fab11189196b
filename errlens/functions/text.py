"""Column expressions for text: trimming, decoding, widths, previews, search.

All are built from Spark SQL functions, so they run inside whole-stage codegen
on the executors; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters PHP's trim() removes: space, tab, LF, CR, NUL, vertical
# tab. Form feed is not among them.
TRIM_CHARS = " \t\n\r\x00\x0b"

# Bytes of an error file that are read at most.
CONTENT_CAP_BYTES = 102400

ELLIPSIS = "..."


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def php_trim(c) -> Column:
    """Strip the six trim characters from both ends."""
    return F.btrim(col_of(c), F.lit(TRIM_CHARS))


def cap_bytes(content, max_bytes: int = CONTENT_CAP_BYTES) -> Column:
    """The first ``max_bytes`` bytes of a binary column; null stays null."""
    return F.substring(col_of(content), 1, max_bytes)


def decode_utf8(content) -> Column:
    """Read bytes as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(content).cast("string"))


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def limit_width(c, n: int, suffix: str = ELLIPSIS) -> Column:
    """Cut text longer than ``n`` characters to ``n``, suffix counted inside.

    When the suffix would leave no text (``n <= len(suffix)``) the head is cut
    to ``n`` characters with no suffix. Null stays null.
    """
    c = col_of(c)
    if n <= len(suffix):
        cut = F.substring(c, 1, n)
    else:
        cut = F.concat(F.substring(c, 1, n - len(suffix)), F.lit(suffix))
    return F.when(F.length(c) > n, cut).otherwise(c)


def limit_path_width(c, n: int = 500) -> Column:
    """Over-long paths become '...' plus their last ``n - 3`` characters."""
    c = col_of(c)
    return F.when(F.length(c) > n, F.concat(F.lit(ELLIPSIS), F.right(c, F.lit(n - 3)))).otherwise(c)


def preview(c, n: int) -> Column:
    """First ``n`` characters plus '...' when longer; null stays null."""
    c = col_of(c)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit(ELLIPSIS))).otherwise(c)


def like_contains_pattern(term: str) -> str:
    """LIKE pattern for 'text contains term'.

    '%' and '_' in the term stay wildcards; a backslash is literal, so it is
    doubled for the LIKE escape character.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def contains_term(c, term: str) -> Column:
    """True when the text contains ``term`` ignoring case; null never matches."""
    return F.coalesce(col_of(c).ilike(like_contains_pattern(term)), F.lit(False))


def is_blank(c) -> Column:
    """Null or empty text."""
    c = col_of(c)
    return c.isNull() | (c == "")


def nonblank(c) -> Column:
    """The text, or null when it is empty."""
    return F.nullif(col_of(c), F.lit(""))


# Severity keywords, searched as substrings of the lower-cased message; the
# first group with a hit names the severity, and no hit means 'error'.
SEVERITY_KEYWORDS = [
    ("fatal_error", ["fatal", "critical"]),
    ("error", ["error", "exception", "fail"]),
    ("warning", ["warn", "deprecated"]),
    ("notice", ["notice", "info"]),
]
DEFAULT_SEVERITY = "error"


def classify_severity(message) -> Column:
    """Severity label of a message from the ranked keyword groups."""
    low = F.lower(F.coalesce(col_of(message), F.lit("")))
    expr = None
    for label, words in SEVERITY_KEYWORDS:
        hit = None
        for w in words:
            cond = low.contains(w)
            hit = cond if hit is None else hit | cond
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SEVERITY))
