"""Spark jobs against plain-Python loops over the same tables."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from errlens.plans import extraction, loglines, redaction

from . import brute
from .conftest import tables

AS_OF = dt.datetime(2026, 1, 14, 12, 0, 0)
FOLDERS = ["sf0.01", "odd"]


def rows_of(folder, name):
    return pq.read_table(f"{tables(folder)}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_error_files(spark, folder):
    want = {}
    for r in rows_of(folder, "raw_files"):
        rec = brute.parse_file(r["path"], r["mtime"], r["content"])
        if rec is not None:
            want[rec["path"]] = rec
    got = {r["path"]: r.asDict() for r in extraction.parse_error_files(spark, tables(folder)).collect()}
    assert set(got) == set(want)
    bad = [p for p in want if got[p] != want[p]]
    assert not bad, (bad[:3], [got[p] for p in bad[:1]], [want[p] for p in bad[:1]])


@pytest.mark.parametrize("folder", FOLDERS)
def test_import_outcomes_follow_the_walk(spark, folder):
    raw = rows_of(folder, "raw_files")
    ledger = rows_of(folder, "ledger")
    stored = {r["code"] for r in rows_of(folder, "occurrences") if r["code"] is not None}
    want = brute.import_walk(raw, ledger, stored, AS_OF)
    got = {r["path"]: (r["code"], r["rank"], r["outcome"])
           for r in extraction.import_outcomes(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("limit", [0, 1, 7, 50])
def test_import_outcomes_under_small_limits(spark, limit):
    folder = "sf0.01"
    raw = rows_of(folder, "raw_files")
    ledger = rows_of(folder, "ledger")
    stored = {r["code"] for r in rows_of(folder, "occurrences") if r["code"] is not None}
    want = brute.import_walk(raw, ledger, stored, AS_OF, limit=limit)
    got = {r["path"]: (r["code"], r["rank"], r["outcome"])
           for r in extraction.import_outcomes(spark, tables(folder), limit=limit).collect()}
    assert got == want
    report = extraction.import_report(spark, tables(folder), limit=limit).first()
    imported = sum(1 for v in want.values() if v[2] == "imported")
    assert report["imported"] == imported
    assert report["limit_reached"] == (imported >= limit)


@pytest.mark.parametrize("folder", FOLDERS)
def test_import_log_lines(spark, folder):
    cutoff = AS_OF - dt.timedelta(days=30)
    want = {}
    for r in rows_of(folder, "log_lines"):
        rec = brute.parse_line(r["value"], AS_OF)
        if rec is not None and rec[0] >= cutoff:
            want[r["line_id"]] = rec
    got = {r["line_id"]: (r["ts"], r["ts_parsed"], r["severity"], r["message"], r["file"], r["line"],
                          r["context"])
           for r in loglines.import_log_lines(spark, tables(folder)).collect()}
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_mask_ips(spark, folder):
    want = {r["id"]: brute.mask_ip(r["ip_address"]) for r in rows_of(folder, "requests")}
    got = {r["id"]: r["ip_address"] for r in redaction.mask_ips(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_scrub_call_args(spark, folder):
    want = {r["fingerprint"]: brute.scrub_args(r["stack"]) for r in rows_of(folder, "error_types")}
    got = {r["fingerprint"]: r["stack"] for r in redaction.scrub_call_args(spark, tables(folder)).collect()}
    assert got == want
