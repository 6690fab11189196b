"""Readers for the stored tables kept as Parquet under one folder.

A tables folder holds one ``<name>.parquet`` per table (a file or a folder of
part files, optionally partitioned). Reading goes through ``spark.read`` so
filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from errlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the schema of a stored table."""
    return spark.createDataFrame([], schemas.TABLES[name])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).occurrences``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
