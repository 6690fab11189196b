"""Runs that tell what fails, when and where, and look after the error types of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from errlens import schemas
from errlens.operators import health, request_dumps
from errlens.plans.reports import REPORT_CLOCK
from errlens.plans.store import read_with_schema, write_table
from errlens.session import new_run_dir, use_utc
from errlens.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def error_trends(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, days: int = 7) -> DataFrame:
    """Occurrences of each visible error type this week against last week, and types never seen before."""
    t = _t(spark, tables_dir)
    return health.error_trends(t.occurrences, t.error_types, as_of, days)


def error_incidents(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """When each visible error type flared up, how often it occurred then, and how long it was quiet before."""
    t = _t(spark, tables_dir)
    return health.error_incidents(t.occurrences, t.error_types, gap_minutes)


def failing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and commands of the application by the number of error files they left."""
    return request_dumps.failing_requests(_t(spark, tables_dir).raw_files)


def find_split_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error types that are one call path under several fingerprints, and hidden ones that so came back."""
    t = _t(spark, tables_dir)
    return health.find_split_types(t.raw_files, t.error_types)


def repair_error_types(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the error types anew as occurrences and error files say they should be, and read them back."""
    t = _t(spark, tables_dir)
    path = f"{new_run_dir(spark, 'repair', out_dir)}/error_types.parquet"
    write_table(health.repair_error_types(t.error_types, t.occurrences, t.raw_files), path)
    return read_with_schema(spark, path, schemas.ERROR_TYPES)
