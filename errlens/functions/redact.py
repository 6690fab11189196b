"""Redaction and masking expressions.

Text redaction replaces site values (host, roots, client id, session prefix)
literally, then a fixed list of patterns (private addresses, URLs, application
paths, Windows paths, e-mail addresses, database hosts, server banners). The
rules are data (``Site``, ``literal_rules`` and ``pattern_rules``) applied in order with
``replace`` and ``regexp_replace``, so they stay inside codegen.

Masks keep a short prefix (values), the first and last four characters
(session ids) or the network part (IP addresses).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from errlens.functions.text import col_of

# ASCII word boundaries: Java's \b would treat letters like 'é' as word characters.
_WB_BEFORE = r"(?<![A-Za-z0-9_])"
_WB_AFTER = r"(?![A-Za-z0-9_])"


@dataclass(frozen=True)
class Site:
    """Values of the installation whose occurrences in text are redacted.

    Unset values skip their rule. ``path_word`` names the application folder
    that the path rule looks for (``/.../<path_word>...``).
    """

    host: str | None = None
    app_root: str | None = None
    doc_root: str | None = None
    client_id: str | None = None
    session_cookie: str | None = None
    path_word: str = "app"

    @property
    def server_root(self) -> str | None:
        if not self.app_root:
            return None
        parent = self.app_root.rstrip("/").rsplit("/", 1)[0]
        return parent or None


def literal_rules(site: Site) -> list[tuple[str, str]]:
    """(search, replacement) pairs, applied in this order; unset values skipped."""
    rules = []
    if site.host and site.host != "localhost":
        rules.append((site.host, "[IP_ADDRESS]"))
    if site.app_root:
        rules.append((site.app_root, "[APP_ROOT]"))
    if site.server_root:
        rules.append((site.server_root, "[SERVER_ROOT]"))
    if site.doc_root:
        rules.append((site.doc_root, "[DOC_ROOT]"))
    rules.append(("/var/www/html", "[DOC_ROOT]"))
    rules.append(("/var/www", "[WEB_ROOT]"))
    if site.client_id and site.client_id != "unknown":
        rules.append((site.client_id, "[CLIENT_ID]"))
    return rules


EMAIL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
# Addresses that follow one another without a gap, for engines without \G.
EMAIL_RUN = r"(?<![a-zA-Z0-9._%+-])(?:" + EMAIL + ")+"


def pattern_rules(site: Site) -> list[tuple[str, str]]:
    """(Java regex, replacement) pairs, applied in this order.

    The URL rule runs before the application-path rule so that a URL is
    redacted whole instead of losing only its path.
    """
    rules = []
    if site.session_cookie and len(site.session_cookie) >= 5:
        rules.append((_WB_BEFORE + re.escape(site.session_cookie[:5]) + r"[a-zA-Z0-9_-]*", "[SESSION_ID]"))
    word = re.escape(site.path_word)
    rules += [
        (_WB_BEFORE + r"(?:10|127|172|192)\.\d{1,3}\.\d{1,3}\.\d{1,3}" + _WB_AFTER, "[IP_ADDRESS]"),
        (r"https?://[^\s'\"<>]+", "[URL]"),
        (r"/[a-zA-Z0-9/._-]*/" + word + r"[a-zA-Z0-9/._-]*", "[APP_PATH]"),
        (r"[A-Z]:\\[a-zA-Z0-9\\._-]*", "[WIN_PATH]"),
        # Anchored at the start of a run of address characters or at the end of the
        # match before: the leftmost match always starts at one of them, and the
        # anchor spares retries inside long tokens.
        (r"(?:(?<![a-zA-Z0-9._%+-])|\G)" + EMAIL, "[EMAIL]"),
        (r"mysql:host=[^;]+;", "mysql:host=[DB_HOST];"),
        (r"host=[^;]+;", "host=[DB_HOST];"),
        (r"Server at \S+ Port \d+", "Server at [HOSTNAME] Port [PORT]"),
    ]
    return rules


def redact_text(c, site: Site) -> Column:
    """Apply the literal rules, then the pattern rules; null stays null."""
    out = col_of(c)
    for search, repl in literal_rules(site):
        out = F.replace(out, F.lit(search), F.lit(repl))
    for pat, repl in pattern_rules(site):
        out = F.regexp_replace(out, pat, repl.replace("\\", "\\\\").replace("$", "\\$"))
    return out


# ---- masks ------------------------------------------------------------------

def mask_prefix(c) -> Column:
    """Keep p characters and star the rest: p = 0 up to length 3, else
    min(3, floor(0.3 * length)). Length is preserved; null stays null."""
    c = col_of(c)
    n = F.length(c)
    p = F.when(n <= 3, F.lit(0)).otherwise(F.least(F.lit(3), F.floor(n * 3 / 10).cast("int")))
    return F.concat(F.substring(c, 1, p), F.repeat(F.lit("*"), n - p))


def mask_session(c) -> Column:
    """Longer than 8: first four, one star per middle character, last four; else all stars."""
    c = col_of(c)
    n = F.length(c)
    return F.when(n > 8, F.concat(F.substring(c, 1, 4), F.repeat(F.lit("*"), n - 8), F.right(c, F.lit(4)))) \
        .otherwise(F.repeat(F.lit("*"), n))


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"
_H = r"[0-9A-Fa-f]{1,4}"
# Eight groups, or fewer with one '::' standing for at least one zero group.
IPV6 = (rf"^(?:{_H}(?::{_H}){{7}}"
        rf"|(?:{_H}(?::{_H}){{0,6}})?::(?:{_H}(?::{_H}){{0,6}})?)\z")


def mask_ip(c) -> Column:
    """IPv4: last octet becomes '***'. IPv6: '::' expanded to zero groups, then
    groups five to eight become '***'. Anything else: ``mask_prefix``."""
    c = col_of(c)
    v4 = F.concat(F.substring_index(c, ".", 3), F.lit(".***"))
    has_gap = F.instr(c, "::") > 0
    left = F.when(has_gap, F.substring_index(c, "::", 1)).otherwise(c)
    right = F.when(has_gap, F.substring_index(c, "::", -1)).otherwise(F.lit(""))

    def groups(s):
        return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, ":"))

    lg, rg = groups(left), groups(right)
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(lg) - F.size(rg))
    full = F.concat(lg, zeros, rg)
    v6 = F.concat(F.array_join(F.slice(full, 1, 4), ":"), F.lit(":***:***:***:***"))
    six_groups_ok = has_gap & (F.size(lg) + F.size(rg) <= 7)
    valid6 = c.rlike(IPV6) & (~has_gap | six_groups_ok)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c.rlike(IPV4), v4)
            .when(valid6, v6)
            .otherwise(mask_prefix(c)))


def shorten_path(c) -> Column:
    """More than two '/'-separated parts become '.../parent/name'."""
    c = col_of(c)
    return F.when(F.size(F.split(c, "/")) > 2, F.concat(F.lit(".../"), F.substring_index(c, "/", -2))).otherwise(c)


SECRET_WORDS = ["password", "token", "secret", "key"]
ARG_LIMIT = 100
ARG_KEEP = 50


def scrub_call_args(c) -> Column:
    """Each '(' ... next ')' span: '(***)' if it names a secret (any case); else,
    over 100 characters, its first 50 plus '...[truncated]...'."""
    secret = r"\((?=[^)]*(?i:" + "|".join(SECRET_WORDS) + r"))[^)]*\)"
    long_span = r"\(([^)]{" + str(ARG_KEEP) + r"})[^)]{" + str(ARG_LIMIT - ARG_KEEP + 1) + r",}\)"
    step = F.regexp_replace(col_of(c), secret, "(***)")
    return F.regexp_replace(step, long_span, "($1...[truncated]...)")


def hash_user_agent(c) -> Column:
    """Unsalted SHA-256 hex of the UTF-8 text; null stays null."""
    return F.sha2(col_of(c), 256)


# Words that make a request-data key sensitive when its lower-cased form
# contains one of them.
SENSITIVE_KEY_WORDS = ["pass", "pwd", "token", "auth", "bearer", "cookie", "session", "key", "secret",
                       "private", "csrf", "xsrf", "mail", "credit", "card", "cvv", "ccv", "ssn", "social",
                       "security"]

