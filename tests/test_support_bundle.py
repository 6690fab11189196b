"""The bundle for outside developers, read back, against plain versions of the redactions."""

import re

import pytest

from errlens.functions import redact as rd
from errlens.operators import redaction as operators
from errlens.plans import exports, redaction
from tests import brute
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundle_read_back(spark, folder):
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{tables(folder)}/{name}.parquet").collect()]
    types, requests = {t["fingerprint"]: t for t in read("error_types")}, {r["id"] for r in read("requests")}
    plainly = lambda text: None if text is None else brute.redact(text, brute.LITERAL_RULES, brute.PATTERN_RULES)
    request = {r["id"]: r.asDict() for r in redaction.sanitize_request_records(spark, tables(folder)).collect()}
    files = {r["id"]: r["file"] for r in redaction.shorten_paths(spark, tables(folder)).collect()}
    want = {}
    for row in read("occurrences"):
        if row["id"] in requests:
            stored = types.get(row["fingerprint"], {"stack": None, "ignored": False})
            want[row["id"]] = ({name: row[name] for name in ("id", "ts", "severity", "line", "code")} | {
                "message": plainly(row["message"]), "file": files[row["id"]], "error_ignored": stored["ignored"],
                "stack": plainly(brute.scrub_args(stored["stack"]))}
                | {name: request[row["id"]][name] for name in ("request_data", "ip_address", "session_id", "user_agent_hash")})
    rows = exports.support_bundle(spark, tables(folder)).collect()
    assert {r["id"]: r.asDict() for r in rows} == want and len(rows) == len(want) > 0
    assert not any(re.search(rd.EMAIL, text) for r in rows for text in (r["message"], r["stack"]) if text)


def test_readable_addresses_are_found(spark):
    # Made-up address.
    rows = spark.createDataFrame([(1, "mail a.b@c.example", None), (2, "none", "x"), (3, None, "<q@r.example>")], "id int, message string, stack string")
    assert {r["id"] for r in operators.readable_addresses(rows, ["message", "stack"]).collect()} == {1, 3}
