"""Exports: CSV for spreadsheets and JSON Lines for tools.

Both write part files with Spark's writers, so an export of any size streams
from the executors to storage and never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column headers of the CSV export, in order.
CSV_HEADERS = ["ID", "Timestamp", "Severity", "Error Message", "File", "Line", "User", "Context", "Analyzed"]

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _blank_if_missing(c: str) -> F.Column:
    """Null, empty or zero values become empty text."""
    s = F.col(c).cast("string")
    return F.when(F.col(c).isNull() | (s == "") | (s == "0"), F.lit("")).otherwise(s)


def csv_rows(rows: DataFrame) -> DataFrame:
    """The export columns with the CSV headers: missing file, line, user and
    context become empty, the flag becomes yes or no."""
    return rows.select(
        F.col("id").cast("string").alias(CSV_HEADERS[0]),
        F.date_format("ts", TIME_FORMAT).alias(CSV_HEADERS[1]),
        F.col("severity").alias(CSV_HEADERS[2]),
        F.coalesce(F.col("message"), F.lit("")).alias(CSV_HEADERS[3]),
        _blank_if_missing("file").alias(CSV_HEADERS[4]),
        _blank_if_missing("line").alias(CSV_HEADERS[5]),
        _blank_if_missing("user_id").alias(CSV_HEADERS[6]),
        _blank_if_missing("context").alias(CSV_HEADERS[7]),
        F.when(F.col("analyzed"), F.lit("yes")).otherwise(F.lit("no")).alias(CSV_HEADERS[8]),
    )


def export_csv(rows: DataFrame, path: str) -> str:
    """Write CSV part files with a header to the new path ``path``; values are kept exactly (no
    trimming), quotes are doubled and empty values stay empty."""
    (csv_rows(rows).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def with_text_times(rows: DataFrame) -> DataFrame:
    """Timestamps as 'yyyy-MM-dd HH:mm:ss' text."""
    cols = [F.date_format(f.name, TIME_FORMAT).alias(f.name)
            if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)) else F.col(f.name)
            for f in rows.schema.fields]
    return rows.select(*cols)


# One task reads a compressed file whole, so none gets more rows than this.
ROWS_PER_FILE = 200_000


def export_json(rows: DataFrame, path: str, compression: str = "none") -> str:
    """Write JSON Lines part files to the new path ``path``, every column present, nulls included."""
    (with_text_times(rows).write.mode("errorifexists").option("ignoreNullFields", False)
     .option("compression", compression).option("maxRecordsPerFile", 0 if compression == "none" else ROWS_PER_FILE).json(path))
    return path
