"""Column helpers against plain Python on random strings (Hypothesis).

Each test draws a batch of strings, evaluates them in one Spark job and
compares every value with a direct Python version of the same rule.
"""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from errlens.functions import redact as rd
from errlens.functions import text as tx

from . import brute

# Letters from several scripts, digits, punctuation that matters to the rules,
# white space of several kinds and characters outside the basic plane.
PIECES = st.sampled_from(list("abcXYZ019 ./_-()@:;\t\n\r\x0b\x00é日本ü€") + ["\U0001F600", "key", "Token", "fail",
                                                                              "-- GET Data --", "-- Cookies --"])
TEXTS = st.lists(st.lists(PIECES, max_size=30).map("".join), min_size=1, max_size=300)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = {r["i"]: r["out"] for r in df.select("i", expr.alias("out")).collect()}
    return [got[i] for i in range(len(values))]


def limit(s, n):
    if len(s) <= n:
        return s
    return s[:n] if n <= 3 else s[:n - 3] + "..."


@SETTINGS
@given(values=TEXTS)
def test_width_limits(spark, values):
    for n in (3, 6, 10):
        assert evaluate(spark, values, tx.limit_width("v", n)) == [limit(v, n) for v in values]
    assert evaluate(spark, values, tx.limit_path_width("v", 8)) == [
        v if len(v) <= 8 else "..." + v[-5:] for v in values]
    assert evaluate(spark, values, tx.preview("v", 5)) == [v if len(v) <= 5 else v[:5] + "..." for v in values]


@SETTINGS
@given(values=TEXTS)
def test_masks(spark, values):
    assert evaluate(spark, values, rd.mask_prefix("v")) == [brute.mask_prefix(v) for v in values]
    assert evaluate(spark, values, rd.mask_session("v")) == [
        v[:4] + "*" * (len(v) - 8) + v[-4:] if len(v) > 8 else "*" * len(v) for v in values]
    assert evaluate(spark, values, rd.hash_user_agent("v")) == [
        hashlib.sha256(v.encode("utf-8")).hexdigest() for v in values]


@SETTINGS
@given(values=TEXTS)
def test_paths_args_and_severity(spark, values):
    def short(v):
        parts = v.split("/")
        return ".../" + "/".join(parts[-2:]) if len(parts) > 2 else v

    assert evaluate(spark, values, rd.shorten_path("v")) == [short(v) for v in values]
    assert evaluate(spark, values, rd.scrub_call_args("v")) == [brute.scrub_args(v) for v in values]
    assert evaluate(spark, values, tx.classify_severity("v")) == [brute.classify(v) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_trim_and_stack(spark, values):
    from errlens.operators import extract

    assert evaluate(spark, values, tx.php_trim("v")) == [v.strip(brute.TRIM) for v in values]
    stack, _ = extract.strip_request_data("v")
    assert evaluate(spark, values, stack) == [brute.stack_of(v) for v in values]
