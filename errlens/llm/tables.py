"""Reading the corpus tables, and tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from errlens.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into a fresh folder under the shared checkpoint folder and
    read it back: later steps reuse the rows instead of computing them again,
    and a lost executor costs nothing that was settled before."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII text takes the fast built-in."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_id(text: Column) -> Column:
    """16 bytes that name a text: no two texts of any corpus share them by chance."""
    return F.unhex(F.md5(text))
