"""Session settings the jobs rely on, and the shared work folder.

Times in every table are zone-less wall clock (``TIMESTAMP_NTZ``). A few Spark
functions (``date_trunc``, casts to ``TIMESTAMP`` for watermarks) pass through
the session time zone, so jobs pin it to UTC to keep wall-clock digits intact.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is ``spark.checkpoint.dir`` as the cluster names it. Only a
single-machine (``local``) session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so NTZ round trips keep their digits."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: writing to a machine-local temporary folder would
    lose data when an executor goes away.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if context is None:
        # A Spark Connect session: the server checkpoints into the configured folder.
        if not value:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        return value.rstrip("/")
    if not value:
        value = context.getCheckpointDir()
    if not value:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session: every task runs here, so a fresh local
        # folder is shared by all of them.
        value = tempfile.mkdtemp(prefix="errlens-")
    context.setCheckpointDir(value)
    return value.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a Spark Connect session."""
    from pyspark.errors import PySparkNotImplementedError

    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def new_run_dir(spark: SparkSession, job: str, parent: str | None = None) -> str:
    """A fresh folder for one run of ``job``: under ``parent`` when given, else
    under the shared folder. Runs only ever write inside their own new folder,
    so nothing that existed before is replaced."""
    base = parent.rstrip("/") if parent else f"{shared_dir(spark)}/errlens"
    return f"{base}/{job}/{uuid.uuid4().hex}"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> SparkSession:
    """Keep streaming state in RocksDB (on local disk, checkpointed) when the
    session uses Spark's default in-memory store; state that grows with the
    input (one key per line id or per code) would otherwise live on the heap.
    A restarted query keeps the store recorded in its checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE_STORE)
    return spark
