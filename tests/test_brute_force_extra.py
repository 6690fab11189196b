"""Remaining jobs against independent plain-Python versions or against the
jobs they are built from."""

import json

import pytest

from errlens.plans import browse, exports, extraction, loglines, redaction, reports

from . import brute
from .conftest import tables
from .test_brute_force import AS_OF, FOLDERS, rows_of

SENSITIVE = ["pass", "pwd", "token", "auth", "bearer", "cookie", "session", "key", "secret", "private", "csrf",
             "xsrf", "mail", "credit", "card", "cvv", "ccv", "ssn", "social", "security"]


def masked_value(value, key, literal, patterns):
    """Independent walk: objects by their own keys, list items by the list's key."""
    if isinstance(value, list):
        return [masked_value(v, key, literal, patterns) for v in value]
    if isinstance(value, dict):
        return {k: masked_value(v, k, literal, patterns) for k, v in value.items()}
    if not isinstance(value, str):
        return value
    if key is not None and any(w in key.lower() for w in SENSITIVE):
        return brute.mask_prefix(value)
    return brute.redact(value, literal, patterns)


def masked_document(text, literal, patterns):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return []
    if not isinstance(doc, (dict, list)):
        return []
    return masked_value(doc, None, literal, patterns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_mask_request_data(spark, folder):
    literal, patterns = brute.LITERAL_RULES, brute.PATTERN_RULES
    want = {r["id"]: masked_document(r["request_data"], literal, patterns) for r in rows_of(folder, "requests")}
    got = {r["id"]: (json.loads(r["request_data"]) if r["request_data"] is not None else None)
           for r in redaction.mask_request_data(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_sanitize_request_records_is_its_parts(spark, folder):
    d = tables(folder)
    whole = {r["id"]: r for r in redaction.sanitize_request_records(spark, d).collect()}
    parts = {
        "request_data": redaction.mask_request_data(spark, d),
        "stack": redaction.redact_text(spark, d),
        "ip_address": redaction.mask_ips(spark, d),
        "session_id": redaction.mask_sessions(spark, d),
        "user_agent_hash": redaction.hash_user_agents(spark, d),
    }
    for col, df in parts.items():
        assert {r["id"]: r[col] for r in df.collect()} == {i: r[col] for i, r in whole.items()}, col


@pytest.mark.parametrize("folder", FOLDERS)
def test_occurrence_detail(spark, folder):
    d = tables(folder)
    literal, patterns = brute.LITERAL_RULES, brute.PATTERN_RULES
    full = {r["id"]: r for r in browse.with_full_content(spark, d).collect()}
    ignored = {t["fingerprint"] for t in rows_of(folder, "error_types") if t["ignored"]}
    occ = {o["id"]: o for o in rows_of(folder, "occurrences") if o["context"] == "error_file"}
    got = {r["id"]: r for r in redaction.occurrence_detail(spark, d).collect()}
    assert set(got) == set(occ)
    for i, r in got.items():
        assert (r["content"], r["file_available"], r["content_bytes"]) == (
            full[i]["content"], full[i]["file_available"], full[i]["content_bytes"])
        assert r["error_ignored"] == (occ[i]["fingerprint"] in ignored)
        assert r["redacted"] == brute.redact(r["content"], literal, patterns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_timestamps(spark, folder):
    import re

    want = {}
    for r in rows_of(folder, "log_lines"):
        m = re.match(r"\[([^\]]*)\]", r["value"])
        if m:
            t = brute.log_time(m.group(1), AS_OF)
            want[r["line_id"]] = (t or AS_OF, t is not None)
    got = {r["line_id"]: (r["ts"], r["ts_parsed"]) for r in loglines.normalize_timestamps(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_per_shape_parsers(spark, folder):
    php, bracket = {}, {}
    for r in rows_of(folder, "log_lines"):
        rec = brute.parse_line(r["value"], AS_OF)
        if rec is None:
            continue
        if rec[-1] == "php_error":
            php[r["line_id"]] = rec
            # A PHP line also has the '[time] message' shape.
            msg = r["value"].split("]", 1)[1].lstrip()
            bracket[r["line_id"]] = (rec[0], rec[1], brute.classify(msg), msg, "app")
        else:
            bracket[r["line_id"]] = (rec[0], rec[1], rec[2], rec[3], rec[6])
    got_php = {r["line_id"]: (r["ts"], r["ts_parsed"], r["severity"], r["message"], r["file"], r["line"], r["context"])
               for r in loglines.parse_php_lines(spark, tables(folder)).collect()}
    got_br = {r["line_id"]: (r["ts"], r["ts_parsed"], r["severity"], r["message"], r["context"])
              for r in loglines.parse_bracket_lines(spark, tables(folder)).collect()}
    assert got_php == php
    assert got_br == bracket


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_occurrences(spark, folder):
    d = tables(folder)
    stored = rows_of(folder, "occurrences")
    recs = {}
    for r in rows_of(folder, "raw_files"):
        rec = brute.parse_file(r["path"], r["mtime"], r["content"])
        if rec is not None:
            recs[rec["code"] + "\x00" + rec["path"]] = rec
    out = extraction.append_occurrences(spark, d).collect()
    assert len(out) == len(stored) + len(recs)
    ids = [r["id"] for r in out]
    assert len(set(ids)) == len(ids)
    top = max(o["id"] for o in stored)
    new = [r for r in out if r["id"] > top]
    assert len(new) == len(recs)
    for r in new:
        assert r["analyzed"] is False and r["context"] == "error_file"
        assert r["created_at"] == AS_OF and r["severity"] == "error"
        assert r["message"] is None or len(r["message"]) <= 2000
        assert r["file"] is None or len(r["file"]) <= 500


def test_export_json_matches_export_rows(spark):
    d = tables("odd")
    rows = {r["id"]: r for r in browse.export_rows(spark, d).collect()}
    back = {r["id"]: r for r in exports.export_occurrences_json(spark, d).collect()}
    assert set(back) == set(rows)
    for i, r in back.items():
        src = rows[i]
        assert r["ts"] == src["ts"].strftime("%Y-%m-%d %H:%M:%S")
        assert r["created_at"] == src["created_at"].strftime("%Y-%m-%d %H:%M:%S")
        for c in ["severity", "message", "file", "line", "code", "user_id", "stack", "error_ignored", "rank"]:
            assert r[c] == src[c], c


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_overview_approx_within_five_percent(spark, folder):
    exact = reports.overview(spark, tables(folder)).first()
    approx = reports.overview_approx(spark, tables(folder)).first()
    for a, e in [("files_approx", "files"), ("codes_approx", "codes")]:
        assert abs(approx[a] - exact[e]) <= 0.05 * exact[e]
    assert (approx["total"], approx["analyzed"]) == (exact["total"], exact["analyzed"])
