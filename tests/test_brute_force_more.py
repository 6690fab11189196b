"""More Spark jobs against plain-Python loops: type merge, ledger, known codes,
full content, per-file text steps, text redaction and the backfill law."""

import datetime as dt
import hashlib

import pytest

from errlens.plans import browse, extraction, redaction

from . import brute
from .conftest import tables
from .test_brute_force import AS_OF, FOLDERS, rows_of


def parsed_records(folder):
    recs = []
    for r in rows_of(folder, "raw_files"):
        rec = brute.parse_file(r["path"], r["mtime"], r["content"])
        if rec is not None:
            rec["mtime"] = r["mtime"]
            recs.append(rec)
    return recs


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_error_types(spark, folder):
    want = brute.merge_types(rows_of(folder, "error_types"), parsed_records(folder))
    got = {r["fingerprint"]: r.asDict() for r in extraction.merge_error_types(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_update_ledger(spark, folder):
    raw = rows_of(folder, "raw_files")
    ledger = rows_of(folder, "ledger")
    stored = {r["code"] for r in rows_of(folder, "occurrences") if r["code"] is not None}
    walk = brute.import_walk(raw, ledger, stored, AS_OF)
    want = {r["path"]: (r["file_id"], r["last_offset"], r["last_check"]) for r in ledger}
    by_path = {r["path"]: r for r in raw}
    for path, (_code, _rank, outcome) in walk.items():
        if outcome in ("known_code", "empty", "expired", "imported"):
            r = by_path[path]
            want[path] = (brute.identity(r["file_id"], r["mtime"]), r["length"], AS_OF)
    got = {r["path"]: (r["file_id"], r["last_offset"], r["last_check"])
           for r in extraction.update_ledger(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_drop_known_codes(spark, folder):
    stored = {r["code"] for r in rows_of(folder, "occurrences") if r["code"] is not None}
    recs = sorted(parsed_records(folder),
                  key=lambda r: (-r["mtime"].timestamp(), r["path"].rsplit("/", 1)[-1], r["path"]))
    want = {}
    for r in recs:
        if r["code"] not in stored and r["code"] not in want:
            want[r["code"]] = r["path"]
    got = {r["code"]: r["path"] for r in extraction.drop_known_codes(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_per_file_text_steps(spark, folder):
    want = {}
    for r in rows_of(folder, "raw_files"):
        if r["content"] is None:
            continue
        text = bytes(r["content"][:brute.CAP]).decode("utf-8", "replace")
        stack = brute.stack_of(text)
        marker = next((m for m in brute.MARKERS if m in text), None)
        want[r["path"]] = (stack, marker, brute.location(text), hashlib.sha256(stack.encode()).hexdigest())
    stripped = extraction.strip_request_data(spark, tables(folder)).collect()
    stacks = {r["path"]: (r["stack"], r["marker"]) for r in stripped}
    locs = {r["path"]: (r["file"], r["line"]) for r in extraction.locate_source(spark, tables(folder)).collect()}
    fps = {r["path"]: r["fingerprint"] for r in extraction.fingerprint_errors(spark, tables(folder)).collect()}
    assert stacks == {p: (w[0], w[1]) for p, w in want.items()}
    assert locs == {p: w[2] for p, w in want.items()}
    assert fps == {p: w[3] for p, w in want.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_with_full_content(spark, folder):
    files = {}
    for r in rows_of(folder, "raw_files"):
        if r["content"] is None:
            continue
        base = r["path"].rsplit("/", 1)[-1]
        key = (not base.lower().endswith(".log"), r["path"])
        code = brute.code_of(base)
        if code not in files or key < files[code][0]:
            files[code] = (key, bytes(r["content"]).decode("utf-8", "replace"))
    stacks = {t["fingerprint"]: t["stack"] for t in rows_of(folder, "error_types")}
    want = {}
    for o in rows_of(folder, "occurrences"):
        text = files.get(o["code"], (None, None))[1] if o["code"] else None
        options = [text, stacks.get(o["fingerprint"]), o["message"]]
        content = next((x for x in options if x), None)
        available = None if not o["code"] else o["code"] in files
        want[o["id"]] = (content, available, len(content.encode()) if content is not None else None)
    got = {r["id"]: (r["content"], r["file_available"], r["content_bytes"])
           for r in browse.with_full_content(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_redact_text(spark, folder):
    literal, patterns = brute.LITERAL_RULES, brute.PATTERN_RULES
    want = {r["id"]: brute.redact(r["stack"], literal, patterns) for r in rows_of(folder, "requests")}
    got = {r["id"]: r["stack"] for r in redaction.redact_text(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_recent_failing_files_from_raw(spark, folder):
    from errlens.plans import reports

    start = AS_OF - dt.timedelta(days=7)
    per_file = {}
    for r in parsed_records(folder):
        if r["ts"] >= start and r["file"]:
            cnt, latest, msgs = per_file.get(r["file"], (0, r["ts"], set()))
            msgs.add(r["message"])
            per_file[r["file"]] = (cnt + 1, max(latest, r["ts"]), msgs)
    order = sorted(per_file, key=lambda f: (-per_file[f][1].timestamp(), -per_file[f][0], f))[:10]
    want = []
    for rank, f in enumerate(order, start=1):
        cnt, latest, msgs = per_file[f]
        samples = [m if len(m) <= 120 else m[:120] + "..." for m in sorted(msgs)[:5]]
        want.append((rank, f, cnt, latest, "\n".join(samples)))
    got = [tuple(r) for r in reports.recent_failing_files_from_raw(spark, tables(folder)).orderBy("rank").collect()]
    assert got == want
