"""Scale partition counts with input size to keep the amount of data per task bounded.

Adaptive query execution coalesces small partitions but does not add more, and a hash join holds
the build side of each partition in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

PARTITION_BYTES = 64 << 20
# Above this limit, tracking shuffle blocks costs more than using larger partitions.
MAX_PARTITIONS = 1 << 18

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_UNKNOWN_SIZE = 2**63 - 1


def input_bytes(df: DataFrame) -> int:
    """Return the stored size of the largest source table of ``df``, or 0 if unknown.

    Does not trigger a Spark job.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    # Skip checkpoints, which are not relations: their size is only the original plan's estimate.
    tables = (source for source in sources if source.nodeName().endswith("Relation"))
    sizes = (int(str(table.computeStats().sizeInBytes())) for table in tables)
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def estimate_partitions(df: DataFrame, at_least: int = 0) -> int:
    """Estimate one partition per ``PARTITION_BYTES`` of input, never below the session setting.

    Use ``at_least`` when the input size underestimates the work.
    """
    n_required = max(-(-input_bytes(df) // PARTITION_BYTES), at_least)
    return max(min(n_required, MAX_PARTITIONS), _session_partitions(df))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(name, None)
    if previous == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def scaled_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count using :func:`estimate_partitions` on ``df``."""
    return setting(
        df.sparkSession, _SHUFFLE_PARTITIONS_KEY, str(estimate_partitions(df))
    )


def join_by_id(
    docs: DataFrame, doc_results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to at most one small row each on ``doc_id``, without sorting their texts.

    The partition count is part of the query plan, so it applies whenever the plan is executed.
    """
    if (n_partitions := estimate_partitions(docs)) > _session_partitions(docs):
        # Repartition only the right side; Spark shuffles the documents to match. It would push
        # an anti-join below an explicit repartition of the documents.
        doc_results = doc_results.repartition(n_partitions, "doc_id")
    return docs.join(doc_results.hint("shuffle_hash"), "doc_id", how)


def repartition_for_compute(
    df: DataFrame, *keys: Column | str, n_partitions: int | None = None
) -> DataFrame:
    """Repartition small, compute-heavy rows that Spark would otherwise process in a single task."""
    return df.repartition(n_partitions or estimate_partitions(df), *keys)


def _session_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
