"""Reading error directories and text logs, and exports read back equal."""

import datetime as dt
import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from errlens import schemas
from errlens.plans import exports
from errlens.sources import sinks

from .conftest import tables


def make_dir(entries):
    d = tempfile.mkdtemp(prefix="errdir-")
    for name, content in entries.items():
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(content)
    return d


def occurrences(spark):
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    rows = [
        (1, t, "error", 'say "hi", then  leave ', "/a.php", 3, "c1", 7, None, None, None, "error_file", True, t, "f"),
        (2, t, "notice", None, None, 0, None, 0, None, None, None, None, False, t, None),
    ]
    return spark.createDataFrame(rows, schemas.OCCURRENCES)


def test_json_export_reads_back_with_nulls(spark):
    out = tempfile.mkdtemp(prefix="json-") + "/x.json"
    sinks.export_json(occurrences(spark), out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert '"session_id":null' in text
    back = {r["id"]: r for r in spark.read.json(out).collect()}
    assert back[1]["ts"] == "2024-01-02 03:04:05" and back[2]["message"] is None


def test_csv_export_reads_back_exactly(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/x.csv"
    sinks.export_csv(occurrences(spark), out)
    back = (spark.read.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    assert back.columns == sinks.CSV_HEADERS
    by = {r["ID"]: r for r in back.collect()}
    assert by["1"]["Error Message"] == 'say "hi", then  leave '
    assert (by["1"]["Analyzed"], by["2"]["Analyzed"]) == ("yes", "no")
    assert by["2"]["Line"] in ("", None) and by["2"]["User"] in ("", None)
    assert back.filter(F.col("Timestamp") == "2024-01-02 03:04:05").count() == 2


def test_exported_json_lines_are_compressed(spark, tmp_path):
    rows = exports.export_occurrences_json(spark, tables("sf0.001"), str(tmp_path))
    written = list(tmp_path.rglob("part-*"))
    lines = [json.loads(line) for p in written for line in gzip.open(p, "rt", encoding="utf-8")]
    assert written and all(p.name.endswith(".json.gz") for p in written)
    assert len(lines) == rows.count() == spark.read.parquet(f"{tables('sf0.001')}/occurrences.parquet").count()
    assert all(set(line) == set(rows.columns) for line in lines)
