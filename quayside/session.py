"""Spark session setup and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from quayside import storage

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sketch and list aggregates hold a few hundred keys per task; the default of 128 forces a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # The JVM does not JIT-compile methods above this size, which wide declared schemas can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One conversion overflows the default codegen cache, which prevents class reuse across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Notification IDs are retained indefinitely, so the state is too large to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on the tuning."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, and make checkpoints go there.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="quayside-")
    shared_dir = storage.qualify_path(spark, shared_dir)
    if not f"{checkpoint_dir}/".startswith(f"{shared_dir}/"):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    parent = _scratch_dir.get() or f"{ensure_shared_dir(spark)}/quayside"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Place the block's :func:`new_work_dir` paths under a scratch directory deleted on exit."""
    scratch = storage.StagingFolder(spark, new_work_dir(spark, "scratch"))
    token = _scratch_dir.set(scratch.path)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        scratch.discard()
