"""Running this package's functions on the executors."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import errlens

BATCH_BYTES = 4 << 20
# Spark sends up to 64 MB to a Python worker at once, and both sides hold them.
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per application,
    so that jobs run whether or not it is installed on the executors."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(errlens.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='errlens-')}/errlens_package", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand. Batches have about 8 MB unless the application sets a size."""
    spark = df.sparkSession
    ship_package(spark)
    if not spark.sparkContext.getConf().contains(ARROW_BYTES):
        spark.conf.set(ARROW_BYTES, "8m")
    return df.mapInArrow(function, schema)


def in_small_batches(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about BATCH_BYTES of ``column``, one row at least."""
    sizes = pc.binary_length(batch.column(column)).to_pylist()
    start, total = 0, 0
    for i, size in enumerate(sizes):
        total += size or 0
        if total >= BATCH_BYTES:
            yield batch.slice(start, i + 1 - start)
            start, total = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
