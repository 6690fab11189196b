"""Which requests fail: the request dump that each error file carries after its stack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errlens.functions import text as tx
from errlens.functions.times import trunc_seconds
from errlens.operators import extract as ex

# A section begins with a line of this form and ends before the next one.
SECTION_START, SECTION_END = "-- ", " --"
GET_SECTION = "-- GET Data --"

# GET parameters that name the page, the command and the object of a request.
PAGE, COMMAND, OBJECT = "baseClass", "cmd", "ref_id"


def section_lines(files: DataFrame, title: str, into: str) -> DataFrame:
    """Add the lines between the first line that is exactly ``title`` and the next section; none without it.

    Each step is a column of its own, so that the text in ``_text`` is split once.
    """
    begin, end = F.array_position("_lines", F.lit(title)).cast("int"), F.array_position("_titles", F.lit(True)).cast("int")
    is_title = lambda line: line.startswith(SECTION_START) & line.endswith(SECTION_END)
    return (files.withColumn("_lines", F.split(F.replace("_text", F.lit("\r\n"), F.lit("\n")), "\n", -1))
            .withColumn("_after", F.when(begin > 0, F.slice("_lines", begin + 1, F.size("_lines"))).otherwise(F.array().cast("array<string>")))
            .withColumn("_titles", F.transform("_after", is_title))
            .withColumn(into, F.when(end > 0, F.slice("_after", 1, end - 1)).otherwise(F.col("_after")))
            .drop("_text", "_lines", "_after", "_titles"))


def parameter(lines: str, name: str) -> Column:
    """Value of the last ``name=value`` line, '' without one."""
    last = F.try_element_at(F.filter(lines, lambda line: line.startswith(f"{name}=")), F.lit(-1))
    return F.coalesce(F.substring(last, len(name) + 2, 2**31 - 1), F.lit(""))


def failing_requests(raw: DataFrame) -> DataFrame:
    """Per page and command: error files, distinct error types and objects, and the latest time."""
    stack, _ = ex.strip_request_data(ex.capped_text())
    files = ex.readable_files(raw).select(
        trunc_seconds("mtime").alias("ts"), ex.fingerprint(stack).alias("fingerprint"),
        tx.decode_utf8("content").alias("_text"))
    requests = section_lines(files, GET_SECTION, "_get").select("ts", "fingerprint", parameter("_get", PAGE).alias("page"), parameter("_get", COMMAND).alias("command"),
                            F.nullif(parameter("_get", OBJECT), F.lit("")).alias("object"))
    return requests.groupBy("page", "command").agg(
        F.count("*").alias("errors"), F.count_distinct("fingerprint").alias("types"),
        F.count_distinct("object").alias("objects"), F.max("ts").alias("latest"))
