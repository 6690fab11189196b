"""Texts and files that are unusual but legal: long blank headers, adjacent
addresses, odd JSON, and stream files that arrive with old modification times."""

import json
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from errlens import schemas
from errlens.functions import redact as rd
from errlens.operators import browse, extract, redaction


def test_headline_after_many_blank_lines(spark):
    text = "\n \n0\n" * 33_000 + "Headline here\nnext"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(F.regexp_extract("t", extract._HEADLINE, 1)).first()[0] == "Headline here"


# The addresses are made up for the test.
ADJACENT = ["to=a@b.com%2Cc@d.org", "a@b.com_c@d.org-e@f.net", "x@y.c%z@w.org", "@a@b.com@c.de", "a@b", "é.a@b.cd,"]
ADDRESS = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


@pytest.fixture(scope="module")
def site():
    return rd.Site()


def test_every_address_goes(spark, site):
    df = spark.createDataFrame([(t,) for t in ADJACENT], "t string").select(rd.redact_text("t", site))
    want = [re.sub(ADDRESS, "[EMAIL]", t) for t in ADJACENT]
    assert [r[0] for r in df.collect()] == want
    mask = redaction.json_masker(site)
    assert [json.loads(mask(json.dumps({"k": t})))["k"] for t in ADJACENT] == want


def test_odd_json_stays_valid(site):
    mask = redaction.json_masker(site)
    assert mask('{"a":1e400,"b":0.1234567890123456789012,"c":-0.0,"d":true,"e":null}') == \
        '{"a":1e400,"b":0.1234567890123456789012,"c":-0.0,"d":true,"e":null}'
    assert mask('{"a":NaN}') == mask("[Infinity]") == mask("[" * 3000 + "]" * 3000) == mask('{"a":') == "[]"
    masked = mask('{"a":"\\ud800 x"}')
    assert masked.encode("utf-8") and json.loads(masked) == {"a": "\ud800 x"}


def test_a_stack_is_redacted_once_for_all_occurrences_of_its_type(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def shout(text):
        if text is not None:
            calls.add(1)
            return text.upper()

    occ = spark.createDataFrame([(i, None, "a" if i < 50 else None, "own") for i in range(52)],
                                "id long, code string, fingerprint string, message string")
    types = spark.createDataFrame([("a", "stack")], "fingerprint string, stack string")
    raw = spark.createDataFrame([], schemas.RAW_FILES)
    rows = browse.with_full_content(occ, types, raw, shout).select("id", "content", "redacted").collect()
    assert sorted(rows) == [(i, "stack", "STACK") if i < 50 else (i, "own", "OWN") for i in range(52)]
    assert calls.value == 3
