"""Compacting the store of a continuous import changes no row, and new types are alerted once."""

import datetime as dt

import pytest

from errlens import schemas
from errlens.streaming import compaction

WITHOUT_ID = [c for c in schemas.OCCURRENCE_COLUMNS if c != "id"]


def test_a_large_day_has_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "FILE_BYTES", 10_000)
    occ = spark.range(200).selectExpr("id", "TIMESTAMP_NTZ'2026-01-01' AS ts", "'message' AS message", "'f' AS file", "string(id) AS code")
    # Spark puts small partitions together, which a truly large day hasn't.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        compaction._write_days(occ, str(tmp_path / "days"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = spark.read.parquet(str(tmp_path / "days"))
    assert back.count() == 200 and 1 < len(back.inputFiles()) <= 5
