"""Exact de-duplication of documents by content hash, confirmed on the bytes.

Two texts are equal when they are identical after lower-casing A-Z. Rows are
grouped by a 128-bit hash of that text together with the text itself, so texts
that merely share a hash stay in separate groups. Counts and the surviving id
are aggregated before the shuffle, hence a text that fills a third of the table
still sends one row per task. Rows then look their group up by narrow digests.

Defined cases: a null text counts as empty; rows with a null ``doc_id`` count
towards their group and survive only when no row of the group has an id;
repeated rows are members like any other; an empty table gives no rows; further
columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import lower_ascii, read_table


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: the group's surviving id, its size and digests.

    Columns: doc_id, keep_id, group_size, kept, text_sha256. The largest doc_id
    of a group survives.
    """
    texts = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("body"))
    hashed = texts.withColumn("content_hash", F.unhex(F.md5("body")))
    groups = (hashed.groupBy("content_hash", "body")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = hashed.select("doc_id", "content_hash", F.sha2("body", 256).alias("text_sha256"))
    return (rows.join(groups, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """The documents whose row survives, with all their columns."""
    survivors = equal_text_groups(docs).where("kept").select("doc_id").distinct()
    return docs.join(survivors, "doc_id", "left_semi")


def documents_with_equal_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stays for its text."""
    return equal_text_groups(read_table(spark, tables_dir, "documents"))
