"""Small hand-built tables with results worked out from the rules."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from errlens import schemas
from errlens.functions import redact as rd
from errlens.functions import text as tx
from errlens.functions.times import week_key
from errlens.operators import extract, redaction, stats

AS_OF = "2024-01-30 12:00:00"
T0 = dt.datetime(2024, 1, 30, 12, 0, 0)


def raw_df(spark, files):
    rows = [(p, m, len(c) if c is not None else 0, c, None) for p, m, c in files]
    return spark.createDataFrame(rows, schemas.RAW_FILES)


# ---- error files ------------------------------------------------------------

ERROR_FILES = [
    ("/logs/a_1.log", b"\nBoom\n#0 Error in /app/A.php:12\n-- GET Data --\nx=1"),
    ("/logs/a_2.log", b"\nBoom\n#0 Error in /app/A.php:12\n-- GET Data --\nx=2"),
    ("/logs/17", b"0\nReal headline"),
    ("/logs/b.error", b"Boom\n-- Cookies --\nc=1\n-- GET Data --"),
    ("/logs/error_3.LOG", b"See /app/B.php:1\n#2 f() in /app/C.php:9"),
    ("/logs/c.log", b"Boom\n-- POST Data --\n/app/D.php:4"),
    ("/logs/d.log", b"\n\n"),
    ("/logs/e.log", b"0"),
    ("/logs/notes.txt", b"anything"),
    ("/logs/f.LOG", b"anything"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    raw = raw_df(spark, [(p, T0, c) for p, c in ERROR_FILES])
    return {r["path"].rsplit("/", 1)[-1]: r for r in extract.parse_error_files(raw).collect()}


def test_error_file_names_and_records(parsed):
    assert set(parsed) == {"a_1.log", "a_2.log", "17", "b.error", "error_3.LOG", "c.log", "d.log"}


def test_error_file_fields(parsed):
    a1 = parsed["a_1.log"]
    assert (a1["code"], a1["message"], a1["file"], a1["line"]) == ("a_1", "Boom", "/app/A.php", 12)
    assert a1["stack"].endswith(":12")
    assert parsed["a_2.log"]["fingerprint"] == a1["fingerprint"]
    r17 = parsed["17"]
    assert (r17["code"], r17["message"], r17["file"], r17["line"]) == ("17", "Real headline", None, None)
    b = parsed["b.error"]
    assert b["code"] == "b.error" and "-- Cookies --" in b["stack"]
    e3 = parsed["error_3.LOG"]
    assert (e3["code"], e3["file"], e3["line"]) == ("error_3", "/app/C.php", 9)
    c = parsed["c.log"]
    assert (c["stack"], c["file"], c["line"]) == ("Boom", "/app/D.php", 4)
    d = parsed["d.log"]
    assert d["message"] == "Error d"
    assert d["fingerprint"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_cap_content_cuts_bytes(spark):
    big = ("é" * 60000).encode("utf-8")  # 120,000 bytes
    out = extract.cap_content(raw_df(spark, [("/logs/1.log", T0, big), ("/logs/2.log", T0, None)])).collect()
    by = {r["path"]: r for r in out}
    assert by["/logs/1.log"]["capped_length"] == 102400 and by["/logs/1.log"]["was_capped"]
    assert by["/logs/2.log"]["content"] is None and by["/logs/2.log"]["capped_length"] is None


# ---- the import scenario ----------------------------------------------------


# ---- log lines --------------------------------------------------------------

LINES = [
    (1, "[22-Jan-2024 08:15:00 CET] PHP Parse error: bad token in /a.php on line 7"),
    (2, "[2024-01-22 08:15:00] PHP Fatal error: stuck in loop in /a.php on line 7"),
    (3, "[2024-01-22 08:15:00] PHP Warning: slow in /a.php on line 7"),
    (4, "[2024/01/22 08:15:00] INFO: login failed"),
    (5, "[Jan 22 08:15:00]DEBUG: started"),
    (6, "[soon] hello"),
    (7, "#1 {main}"),
    (8, "[2024-02-30 08:15:00] impossible date"),
    (9, "[5-Jan-2024 08:15:00 UTC] PHP Notice: short day in /b.php on line 99999999999"),
]


# ---- statistics -------------------------------------------------------------

def occ_df(spark, rows):
    """Occurrence rows from (id, ts, severity, message, file) tuples."""
    full = [(i, ts, sev, msg, f, None, None, None, None, None, None, "app", False, ts, None)
            for i, ts, sev, msg, f in rows]
    return spark.createDataFrame(full, schemas.OCCURRENCES)


def test_week_keys_split_at_new_year(spark):
    days = [dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 7),
            dt.datetime(2025, 12, 31), dt.datetime(2026, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "ts TIMESTAMP_NTZ")
    got = [r[0] for r in df.select(week_key("ts")).collect()]
    assert got == ["2023-W53", "2024-W00", "2024-W00", "2024-W01", "2025-W52", "2026-W00"]


def test_daily_series_boundary(spark):
    occ = occ_df(spark, [(1, dt.datetime(2024, 1, 23, 11, 59, 59), "error", "m", "/f.php"),
                         (2, dt.datetime(2024, 1, 23, 12, 0, 0), "error", "m", "/f.php")])
    got = {r["day"]: r["cnt"] for r in stats.daily_series(occ, AS_OF, 7).collect()}
    assert got[dt.date(2024, 1, 23)] == 1
    assert len(got) == 8 and all(got[dt.date(2024, 1, d)] == 0 for d in range(24, 31))


def test_empty_table_statistics(spark):
    occ = occ_df(spark, [])
    assert [r["cnt"] for r in stats.hourly_series(occ, AS_OF).collect()] == [0] * 24
    assert len(stats.daily_series(occ, AS_OF).collect()) == 7
    assert stats.weekly_series(occ, AS_OF).count() == 0
    assert stats.overview(occ).first().asDict() == {"total": 0, "analyzed": 0, "unanalyzed": 0, "files": 0,
                                                    "codes": 0}


def test_recency_outranks_volume_and_namesakes_stay_apart(spark):
    rows = [(i, T0 - dt.timedelta(days=1), "error", f"m{i}", "/x/A.php") for i in range(100)]
    rows.append((200, T0 - dt.timedelta(hours=1), "error", "late", "/y/B.php"))
    rows += [(300, T0 - dt.timedelta(hours=2), "error", "u1", "/x/U.php"),
             (301, T0 - dt.timedelta(hours=3), "error", "u2", "/y/U.php")]
    occ = occ_df(spark, rows)
    top = stats.top_files(occ, AS_OF).collect()
    assert top[0]["file"] == "/y/B.php"
    chart = stats.file_chart(occ, AS_OF).collect()
    assert [r["label"] for r in chart].count("U.php") == 2
    a = [r for r in top if r["file"] == "/x/A.php"][0]
    assert a["total"] == 100 and len(a["samples"].split("\n")) == 5


# ---- masks and widths -------------------------------------------------------

SITE = rd.Site(path_word="shop")


def one(spark, col_expr, value):
    return spark.createDataFrame([(value,)], "v STRING").select(col_expr).first()[0]


@pytest.mark.parametrize("text,want", [
    ("10.1.2.3 8.8.8.8 bo@example.org", "[IP_ADDRESS] 8.8.8.8 [EMAIL]"),
    ("/var/www/html/a.php mysql:host=db1;", "[DOC_ROOT]/a.php mysql:host=[DB_HOST];"),
    ("https://example.org/shop.php?t=1", "[URL]"),
    # Made up for the test: a fake credential that no rule covers.
    ("unknown user password=abc", "unknown user password=abc"),
])
def test_redact_text(spark, text, want):
    assert one(spark, rd.redact_text("v", SITE), text) == want


def test_mask_request_data_walks_nested_values():
    mask = redaction.json_masker(SITE)
    # Made up for the test: a fake password value.
    got = mask('{"Passwd":"abcdefg","card":1234,"auth":{"name":"bo"}}')
    assert got == '{"Passwd":"ab*****","card":1234,"auth":{"name":"bo"}}'
    assert mask("42") == "[]" and mask("not json") == "[]" and mask(None) is None
    assert mask('{"tokens":["abcd","efgh"]}') == '{"tokens":["a***","e***"]}'


@pytest.mark.parametrize("value,want", [("abc", "***"), ("abcd", "a***"), ("abcdefg", "ab*****"),
                                        ("abcdefghij", "abc*******"), ("", "")])
def test_mask_prefix(spark, value, want):
    assert one(spark, rd.mask_prefix("v"), value) == want


@pytest.mark.parametrize("value,want", [("203.0.113.9", "203.0.113.***"), ("999.1.1.1", "99*******"),
                                        ("2001:db8::1", "2001:db8:0:0:***:***:***:***"),
                                        ("1:2:3:4:5:6:7:8", "1:2:3:4:***:***:***:***"),
                                        ("1:::2", "1****")])
def test_mask_ip(spark, value, want):
    assert one(spark, rd.mask_ip("v"), value) == want


@pytest.mark.parametrize("value,want", [("12345678", "********"), ("123456789", "1234*6789"), ("", "")])
def test_mask_session(spark, value, want):
    assert one(spark, rd.mask_session("v"), value) == want


@pytest.mark.parametrize("value,want", [("/a/b.php", ".../a/b.php"), ("a/b.php", "a/b.php"), ("", "")])
def test_shorten_path(spark, value, want):
    assert one(spark, rd.shorten_path("v"), value) == want


def test_scrub_call_args(spark):
    assert one(spark, rd.scrub_call_args("v"), "f(apiKey=1) g(2)") == "f(***) g(2)"
    long_arg = "x" * 120
    assert one(spark, rd.scrub_call_args("v"), f"h({long_arg})") == "h(" + "x" * 50 + "...[truncated]...)"


@pytest.mark.parametrize("n,want", [(8, "abcdefgh"), (6, "abc..."), (3, "abc")])
def test_limit_width(spark, n, want):
    assert one(spark, tx.limit_width("v", n), "abcdefgh") == want


def test_limit_path_width(spark):
    assert one(spark, tx.limit_path_width("v", 8), "/a/b/c.php") == "...c.php"


def test_search_term_wildcards(spark):
    df = spark.createDataFrame([("KA_1",), ("kax1",), ("ka\\1",), (None,)], "code STRING")
    got = [r[0] for r in df.filter(tx.contains_term("code", "ka_1")).collect()]
    assert got == ["KA_1", "kax1", "ka\\1"]
    assert df.filter(tx.contains_term("code", "a\\1")).count() == 1
    assert df.filter(F.col("code").isNull() & tx.contains_term("code", "x")).count() == 0
