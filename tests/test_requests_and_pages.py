"""Failing requests against a plain loop, and pages opened by bookmark or by a deep offset."""

import datetime as dt

import pytest

from errlens.operators import browse, ranking, request_dumps
from errlens.plans import browse as lists
from errlens.plans import health
from tests import brute
from tests.conftest import tables

RAW = "path string, mtime timestamp_ntz, length bigint, content binary, file_id string"


def get_data(content):
    lines = bytes(content).decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
    found = {}
    if "-- GET Data --" in lines:
        for line in lines[lines.index("-- GET Data --") + 1:]:
            if line.startswith("-- ") and line.endswith(" --"):
                break
            name, equals, value = line.partition("=")
            if equals:
                found[name] = value
    return found


def plain_report(files):
    groups = {}
    for f in files:
        record = brute.parse_file(f["path"], f["mtime"], f["content"])
        if record:
            data = get_data(f["content"])
            groups.setdefault((data.get("baseClass", ""), data.get("cmd", "")), []).append((record, data.get("ref_id", "")))
    return {(*key, len(rows), len({r["fingerprint"] for r, _ in rows}), len({o for _, o in rows} - {""}), max(r["ts"] for r, _ in rows))
            for key, rows in groups.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failing_requests(spark, folder):
    files = [r.asDict() for r in spark.read.parquet(f"{tables(folder)}/raw_files.parquet").collect()]
    want = plain_report(files)
    assert {tuple(r) for r in health.failing_requests(spark, tables(folder)).collect()} == want
    assert len(want) > 1


def test_request_dumps_made_up_for_the_test(spark):
    head, at = "Boom\n", dt.datetime(2026, 1, 1)
    texts = [
        "-- GET Data --\ncmd=a\ncmd=b=c\nbaseClass=\nref_id=7\n-- POST Data --\ncmd=post",
        "-- GET Data --\r\ncmd=b=c\r\nno value\r\nref_id=8\r\n-- --\r\nref_id=9",
        " -- GET Data --\ncmd=indented title",
        "-- GET Data --",
        "-- POST Data --\ncmd=x\n-- GET Data --\nCMD=upper\nbaseClass=p\n-- GET Data --\nbaseClass=second",
        "",
    ]
    rows = [(f"/{i}.log", at, 1, (head + text).encode() + b"\n\xff", None) for i, text in enumerate(texts)]
    rows += [("/9.log", at, 0, b"", None), ("/10.log", None, 1, b"x", None), ("/11.log", at, 1, None, None)]
    raw = spark.createDataFrame(rows, RAW)
    want = plain_report([dict(zip(raw.columns, row)) for row in rows])
    assert {tuple(r) for r in request_dumps.failing_requests(raw).collect()} == want
    assert ("", "b=c", 2, 1, 2, at) in want
    assert request_dumps.failing_requests(raw.limit(0)).count() == 0


def test_a_bookmark_opens_exactly_its_page(spark):
    read = lambda name: spark.read.parquet(f"{tables('odd')}/{name}.parquet")
    occ, types = read("occurrences"), read("error_types")
    marks = lists.page_bookmarks(spark, tables("odd"))
    listed = [r["id"] for r in browse.hide_ignored(occ, types).orderBy("ts", "id").select("id").collect()][::-1]
    pages = marks.count()
    assert pages == -(-len(listed) // 50)
    for page in (1, 2, pages):
        assert [r["id"] for r in browse.open_page(occ, types, marks, page).collect()] == listed[(page - 1) * 50:page * 50]
    assert browse.open_page(occ, types, marks, pages + 1).count() == 0
    assert browse.page_bookmarks(occ.limit(0), types).count() == 0


@pytest.mark.parametrize("order, direction", [("file", "ASC"), ("message", "DESC"), ("unknown", "ASC")])
def test_deep_pages_equal_shallow_ones(spark, monkeypatch, order, direction):
    occ = spark.read.parquet(f"{tables('odd')}/occurrences.parquet")
    shallow = browse.page_occurrences(occ, order, direction, 333, 40).collect()
    monkeypatch.setattr(ranking, "DEEP_ROW", 0)
    assert browse.page_occurrences(occ, order, direction, 333, 40).select("id", "rank").collect() == [(r["id"], r["rank"]) for r in shallow]


@pytest.mark.parametrize("n", [1, 30, 77, 400, 10**6])
def test_nth_row_by_sort_and_by_position(spark, monkeypatch, n):
    occ = spark.read.parquet(f"{tables('odd')}/occurrences.parquet").select("id", "ts")
    find = lambda: ranking.nth_row(occ, "ts", browse.sort_order(), n)
    rows = sorted(occ.collect(), key=lambda r: (r["ts"], r["id"]), reverse=True)
    want = rows[n - 1] if n <= len(rows) else None
    assert find() == want
    monkeypatch.setattr(ranking, "DEEP_ROW", 0)
    assert find() == want
