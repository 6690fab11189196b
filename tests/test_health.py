"""Trends, split types and repairs of error types against plain loops over the same rows."""

import datetime as dt
import re

import pytest

from errlens.operators import health
from errlens.plans import health as runs
from tests import brute
from tests.conftest import tables

AS_OF = dt.datetime(2026, 1, 14, 12)
WEEK = dt.timedelta(days=7)
FOLDERS = ["sf0.01", "odd"]


def read(spark, folder, *names):
    return [[r.asDict() for r in spark.read.parquet(f"{tables(folder)}/{name}.parquet").collect()] for name in names]


def by_fingerprint(rows):
    groups = {}
    for row in rows:
        if row["fingerprint"] is not None:
            groups.setdefault(row["fingerprint"], []).append(row)
    return groups


@pytest.mark.parametrize("folder", FOLDERS)
def test_trends(spark, folder):
    occ, types = read(spark, folder, "occurrences", "error_types")
    types, want = {t["fingerprint"]: t for t in types}, []
    for print_, rows in by_fingerprint(occ).items():
        stored = types.get(print_, {"ignored": False, "first_seen": None, "last_seen": None})
        now = sum(r["ts"] >= AS_OF - WEEK for r in rows)
        before = sum(AS_OF - 2 * WEEK <= r["ts"] < AS_OF - WEEK for r in rows)
        if stored["ignored"] or not now + before:
            continue
        times = [r["ts"] for r in rows] + [t for t in (stored["first_seen"], stored["last_seen"]) if t]
        want.append((print_, now, before, (now - before) / before if before else None, min(times) >= AS_OF - WEEK,
                     max(rows, key=lambda r: (r["ts"], r["id"]))["message"]))
    want.sort(key=lambda r: (r[2] - r[1], -r[1], r[0]))
    found = sorted((tuple(r) for r in runs.error_trends(spark, tables(folder), AS_OF).collect()), key=lambda r: r[-1])
    assert found == [(*row, rank) for rank, row in enumerate(want, 1)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_types(spark, folder):
    raw, types = read(spark, folder, "raw_files", "error_types")
    records = by_fingerprint(filter(None, (brute.parse_file(r["path"], r["mtime"], r["content"]) for r in raw)))
    stacks = {t["fingerprint"]: t["stack"] for t in types if t["stack"] is not None} | {f: rows[0]["stack"] for f, rows in records.items()}
    hidden, groups = {t["fingerprint"] for t in types if t["ignored"]}, {}
    for print_, stack in stacks.items():
        path = tuple(line for line in (line.strip(" \t\r") for line in stack.split("\n")) if re.match("#[0-9]", line))
        if path:
            groups.setdefault(path, []).append(print_)
    want = set()
    for path, prints in groups.items():
        if len(prints) > 1:
            files = [(p, r["ts"]) for p in prints for r in records.get(p, [])]
            ignored = sum(p in hidden for p in prints)
            back = sum(p not in hidden for p, _ in files) if ignored else 0
            want.add((min(prints), len(prints), ignored, len(path), len(files), back, max((t for _, t in files), default=None)))
    assert {tuple(r) for r in runs.find_split_types(spark, tables(folder)).collect()} == want
    assert want


@pytest.mark.parametrize("folder", FOLDERS)
def test_repairs_and_their_laws(spark, folder):
    occ, types, raw = read(spark, folder, "occurrences", "error_types", "raw_files")
    groups, stored, stacks = by_fingerprint(occ), {t["fingerprint"]: t for t in types}, {}
    for r in raw:
        if r["content"] is not None:
            stack = brute.stack_of(bytes(r["content"][:brute.CAP]).decode("utf-8", "replace"))
            stacks[brute.hashlib.sha256(stack.encode()).hexdigest()] = stack
    want = {}
    for print_ in {*groups, *stored}:
        rows = groups.get(print_, [])
        newest = max(rows, key=lambda r: (r["ts"], r["id"]), default=None)
        row = stored.get(print_) or {"fingerprint": print_, "stack": None, **{c: newest[c] for c in ("file", "line", "severity")},
                                     "first_seen": None, "last_seen": None, "occurrence_count": 0, "ignored": False,
                                     "ignored_at": None, "ignored_by": None, "note": None}
        times = [t for t in (row["first_seen"], row["last_seen"], *(r["ts"] for r in rows)) if t]
        want[print_] = row | {"stack": row["stack"] if row["stack"] is not None else stacks.get(print_), "first_seen": min(times, default=None),
                              "last_seen": max(times, default=None), "occurrence_count": max(row["occurrence_count"], len(rows))}
    repaired = runs.repair_error_types(spark, tables(folder))
    assert {r["fingerprint"]: r.asDict() for r in repaired.collect()} == want
    source = lambda name: spark.read.parquet(f"{tables(folder)}/{name}.parquet")
    again = health.repair_error_types(repaired, source("occurrences"), source("raw_files"))
    assert again.exceptAll(repaired).isEmpty() and repaired.exceptAll(again).isEmpty()
