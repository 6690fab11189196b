"""Runs over a store against plain lists that change as the runs change the tables."""

import datetime as dt
from collections import Counter

import pytest

from errlens.plans import schedule
from tests import brute
from tests.conftest import tables

AS_OF = dt.datetime(2026, 1, 14, 12)


class PlainTables:
    """Occurrences with a number that orders equal times, types and ledger."""

    def __init__(self, spark, folder):
        read = lambda name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
        self.raw, self.ledger = read("raw_files"), {r["path"]: r for r in read("ledger")}
        self.rows = [r | {"new": False} for r in read("occurrences")]
        self.types = {r["fingerprint"]: r for r in read("error_types")}
        self.given_types = set(self.types)

    def hide(self):
        for row in self.types.values():
            row["ignored"] |= "/Chat/" in (row["file"] or "")

    def import_files(self, as_of, limit=1000, max_rows=10000, future=False):
        raw = [r for r in self.raw if future or r["mtime"] is None or r["mtime"] <= as_of]
        walk = {path: row[-1] for path, row in brute.import_walk(
            raw, list(self.ledger.values()), {r["code"] for r in self.rows if r["code"]}, as_of, limit=limit).items()}
        number = max((r["id"] for r in self.rows), default=0)
        for r in sorted((r for r in raw if r["mtime"]), key=lambda r: (AS_OF - r["mtime"], r["path"].rsplit("/", 1)[-1])):
            outcome = walk.get(r["path"])
            if outcome in ("known_code", "empty", "expired", "imported"):
                self.ledger[r["path"]] = {"path": r["path"], "file_id": brute.identity(r["file_id"], r["mtime"]), "last_offset": r["length"]}
            if outcome == "imported":
                record, number = brute.parse_file(r["path"], r["mtime"], r["content"]), number + 1
                self.rows.append(record | {"id": number, "analyzed": False, "new": True})
                new = {"fingerprint": record["fingerprint"], "ignored": False, "occurrence_count": 0, "file": record["file"]}
                self.types.setdefault(record["fingerprint"], new)["occurrence_count"] += 1
        self.rows = sorted((r for r in self.rows if r["ts"] >= as_of - dt.timedelta(days=30)),
                           key=lambda r: (r["ts"], r["id"]), reverse=True)[:max_rows]
        used = {r["fingerprint"] for r in self.rows}
        self.types = {f: row for f, row in self.types.items() if f in used}
        return Counter(walk.values())

    def is_hidden(self, row) -> bool:
        return row["fingerprint"] in self.types and self.types[row["fingerprint"]]["ignored"]


@pytest.mark.parametrize("limit, max_rows", [(1000, 10000), (5, 137)])
def test_each_run_starts_from_what_the_run_before_left(spark, limit, max_rows):
    plain = PlainTables(spark, tables("sf0.001"))
    plain.hide()
    want = []
    for days_ago in (2, 1, 0):
        run_at = AS_OF - dt.timedelta(days=days_ago)
        counts = plain.import_files(run_at, limit, max_rows)
        want.append((run_at, counts["imported"], counts["tracked"] + counts["known_code"], counts["error"], len(plain.rows),
                     len(plain.types), len(plain.ledger), sum(map(plain.is_hidden, plain.rows))))
    found = schedule.scheduled_imports(spark, tables("sf0.001"), AS_OF, runs=3, limit=limit, max_rows=max_rows)
    assert sorted(map(tuple, found.collect())) == want


def test_overlapping_changes_are_all_kept(spark):
    plain = PlainTables(spark, tables("sf0.001"))
    plain.hide()
    for row in plain.rows:
        row["analyzed"] |= row["ts"] < dt.datetime(2026, 1, 8)
    plain.import_files(AS_OF, future=True)
    rows, analyzed = (Counter(r["fingerprint"] for r in plain.rows if r["analyzed"] or not only) for only in (False, True))
    want = {(f, row["ignored"], row["occurrence_count"], rows[f], analyzed[f]) for f, row in plain.types.items()}
    assert {tuple(r) for r in schedule.overlapping_changes(spark, tables("sf0.001"), AS_OF).collect()} == want


def test_report_on_what_an_import_left(spark):
    plain = PlainTables(spark, tables("odd"))
    plain.import_files(AS_OF, future=True)
    want = {}
    for row in plain.rows:
        if row["file"] and row["ts"] >= AS_OF - dt.timedelta(days=7):
            want.setdefault(row["file"], []).append(row)
    types = lambda rows: {r["fingerprint"] for r in rows} - {None}
    want = {(file, len(rows), sum(r["new"] for r in rows), sum(map(plain.is_hidden, rows)), len(types(rows)),
             len((types(rows) & set(plain.types)) - plain.given_types), max(r["ts"] for r in rows)) for file, rows in want.items()}
    assert {tuple(r) for r in schedule.import_and_report(spark, tables("odd"), AS_OF).collect()} == want
