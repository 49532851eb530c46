"""Intermediate tables in the shared folder: they outlive executors, but not their operator."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.sizing import setting, scaled_shuffle_partitions
from quayside.session import scratch_space, new_work_dir
from quayside.storage import escape_glob

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session hand rows to Python 8 MB at a time, unless its owner has chosen a size.

    By default a batch of texts is many times that, and is held several times outside of the heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8000000")


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``df`` now, into Parquet, and let Spark release the shuffles that led to it."""
    spark = df.sparkSession
    path = path or new_work_dir(spark, "table")
    limit_arrow_batch_size(spark)
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"), scaled_shuffle_partitions(df):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def self_cleaning(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator save its result and then delete the tables that it saved on the way.

    Its shuffles get as many partitions as its input needs.
    """

    @functools.wraps(operator)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = new_work_dir(df.sparkSession, operator.__name__.strip("_"))
        with scratch_space(df.sparkSession), scaled_shuffle_partitions(df):
            return materialize(operator(df, *args, **kwargs), result_path)

    return run


def without_broadcasts(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a :func:`self_cleaning` operator whose tables all grow with its input join by shuffles.

    Spark judges a saved table by its compressed size, counts an array as one element and ignores
    the rows that ``explode`` adds. So it would gather many times its threshold in one process.
    """

    @functools.wraps(operator)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        with setting(spark, _BROADCAST_THRESHOLD_KEY, "-1"), setting(
            spark, _ADAPTIVE_BROADCAST_THRESHOLD_KEY, "-1"
        ):
            return operator(df, *args, **kwargs)

    return run
