"""Redaction runs over a tables folder.

``SITE`` holds the installation values the packaged runs redact; pass another
``Site`` for a different installation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from errlens.functions import redact as rd
from errlens.operators import browse, redaction
from errlens.session import use_utc
from errlens.sources.tables import Tables

SITE = rd.Site(host="learn.example.org", app_root="/srv/www/app", doc_root="/var/www/html",
               client_id="campus1", session_cookie=None, path_word="app")


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def _requests(spark, tables_dir):
    """Request records once per id (repeated rows are identical copies)."""
    return _t(spark, tables_dir).requests.dropDuplicates(["id"])


def redact_text(spark, tables_dir, site=SITE):
    """Request stack texts with hosts, roots, addresses, URLs, paths, e-mails and DB hosts redacted."""
    req = _requests(spark, tables_dir).select("id", "stack")
    return redaction.redact_text(req, ["stack"], site)


def redact_for_sharing(spark, tables_dir, site=SITE, mask=False):
    """Occurrence messages redacted for sharing, which applies even with masking off."""
    occ = _t(spark, tables_dir).occurrences.select("id", "message")
    return redaction.redact_text(occ, ["message"], site, mask=mask, sharing=True)


def mask_request_data(spark, tables_dir, site=SITE):
    """Nested request data with sensitive values starred and other strings redacted."""
    req = _requests(spark, tables_dir).select("id", "request_data")
    return redaction.mask_request_data(req, "request_data", site)


def mask_values(spark, tables_dir):
    """Request session ids prefix-masked (a short prefix kept, the rest starred)."""
    return redaction.mask_values(_requests(spark, tables_dir).select("id", "session_id"), ["session_id"])


def mask_ips(spark, tables_dir):
    """Request IP addresses masked: last IPv4 octet, trailing IPv6 groups, else a prefix mask."""
    return redaction.mask_ips(_requests(spark, tables_dir).select("id", "ip_address"))


def mask_sessions(spark, tables_dir):
    """Request session ids masked, keeping the first and last four characters of long ones."""
    return redaction.mask_sessions(_requests(spark, tables_dir).select("id", "session_id"))


def hash_user_agents(spark, tables_dir):
    """Request user agents replaced by their SHA-256."""
    return redaction.hash_user_agents(_requests(spark, tables_dir).select("id", "user_agent"))


def shorten_paths(spark, tables_dir):
    """Occurrence source paths shortened to their last two parts."""
    return redaction.shorten_paths(_t(spark, tables_dir).occurrences.select("id", "file"))


def scrub_call_args(spark, tables_dir):
    """Error-type stacks with secret call arguments hidden and long ones shortened."""
    return redaction.scrub_call_args(_t(spark, tables_dir).error_types.select("fingerprint", "stack"))


def sanitize_request_records(spark, tables_dir, site=SITE):
    """Request records made safe to store: data masked, stack redacted, IP, session and agent masked."""
    out = redaction.sanitize_records(_requests(spark, tables_dir), site)
    return out.select("id", "request_data", "stack", "ip_address", "session_id", "user_agent_hash")


def occurrence_detail(spark, tables_dir, site=SITE):
    """Detail of every error-file occurrence: ignore flag, fullest content and
    its redacted form."""
    t = _t(spark, tables_dir)
    occ = t.occurrences.filter(F.col("context") == "error_file")
    full = browse.with_full_content(occ, t.error_types, t.raw_files, lambda text: rd.redact_text(text, site))
    flagged = browse.with_ignore_flag(full, t.error_types)
    return flagged.select("id", "error_ignored", "content", "file_available", "content_bytes", "redacted")
