"""Session helpers: a configured session for the command-line jobs and the shared scratch folder.

Jobs that cut lineage or write intermediate tables use the folder named by the session's
``spark.checkpoint.dir``. On a cluster that folder must be shared storage, so a missing
setting is an error there; a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tallyrig", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and timestamps pinned to UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # streaming state (running counts, every property seen) lives in RocksDB, off the heap
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        # each micro-batch checkpoints only the state it changed, not a full snapshot
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one only in local mode.

    A session without a SparkContext on this side (Spark Connect) must name the folder in
    ``spark.checkpoint.dir``; the server then checkpoints there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return configured
    root = configured or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyrig-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's intermediate output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tallyrig/{label}-{uuid.uuid4().hex}"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Tables written inside send Python functions at most ``rows`` rows at once.

    The executor and its Python worker both hold a whole batch, which is much for long texts.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table in the shared scratch folder and read back.

    Cuts lineage like a checkpoint, runs the plan once, and survives lost executors.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
