"""Per-key deduplication and running aggregates that avoid sorting a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from quayside.operators.checkpoints import eager_checkpoint


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the last row per key, using partial aggregation before the shuffle."""
    return _keep_one_per_key(df, keys, order_by, "max_by")


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key, using partial aggregation before the shuffle."""
    return _keep_one_per_key(df, keys, order_by, "min_by")


def _keep_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    selected_row = expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS _row"
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(selected_row).selectExpr(*columns)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative ``sum``, ``min`` or ``max`` of a SQL expression within each key.

    ``exclusive`` excludes the current row. ``backward`` accumulates from the key's last row.
    """

    function: str
    value: str
    exclusive: bool = False
    backward: bool = False

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> str:
        """Return this aggregate as a SQL window expression. A sum over an empty frame is 0."""
        direction = " DESC" if self.backward else ""
        frame_end = "1 PRECEDING" if self.exclusive else "CURRENT ROW"
        window = f"""{self.function}({self.value}) OVER (
            PARTITION BY {", ".join(keys)}
            ORDER BY {", ".join(column + direction for column in order_by)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"""
        return f"coalesce({window}, 0)" if self.function == "sum" else window

    def merged(self, left: str, right: str) -> str:
        """Return SQL that merges two partial aggregates."""
        templates = {
            "sum": "{} + {}",
            "min": "least({}, {})",
            "max": "greatest({}, {})",
        }
        return templates[self.function].format(left, right)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates with a plain window. Use only for keys known to have few rows."""
    return df.selectExpr(
        "*", *(f"{agg.over(keys, order_by)} AS {name}" for name, agg in aggs.items())
    )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column | None = None,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, for keys with any number of rows. Scans ``df`` twice.

    One window runs within each bucket of a key's rows; a second, over the per-bucket totals,
    carries over the result of the preceding buckets. Row numbers, lags and as-of joins can all
    be expressed this way. ``keys`` must not be null, and ``order_by`` must have no ties.

    By default the buckets are range partitions, which Spark balances by sampling, regardless of
    skew. Passing a ``bucket`` that is non-decreasing along ``order_by`` avoids that shuffle.
    """
    if bucket is None:
        partitioned = df.repartitionByRange(*keys, *order_by)
        bucketed = eager_checkpoint(
            partitioned.withColumn("_bucket", spark_partition_id())
        )
    else:
        bucketed = df.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        *(expr(f"{agg.function}({agg.value}) AS {name}") for name, agg in aggs.items())
    )
    carry_aggs = {
        f"_carried_{name}": replace(agg, value=name, exclusive=True)
        for name, agg in aggs.items()
    }
    carryover = with_window_aggregates(
        bucket_totals, keys, ["_bucket"], **carry_aggs
    ).drop(*aggs)
    return (
        with_window_aggregates(bucketed, bucket_keys, order_by, **aggs)
        .join(carryover, bucket_keys, "left")
        .selectExpr(
            *df.columns,
            *(
                f"{agg.merged(f'_carried_{name}', name)} AS {name}"
                for name, agg in aggs.items()
            ),
        )
    )
