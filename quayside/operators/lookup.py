"""Many-to-one lookup joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

import copy
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from quayside.operators.checkpoints import measured

# Spark's threshold allows for poor size estimates. A measured table is safe to broadcast up to this.
MEASURED_BROADCAST_BYTES = 64 << 20

_SALT_BUCKETS = 4096
_ROW_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")
_ROW_OVERHEAD_BYTES = 40
_FIELD_BYTES = 16


def hash_salt(*columns: str) -> Column:
    """Return a salt hashed from ``columns``. It is deterministic across task retries."""
    return expr(f"pmod(xxhash64({', '.join(columns)}), {_SALT_BUCKETS})")


def row_hash() -> Column:
    """Return a stable hash of a row's Parquet file and position, which distinguishes duplicates."""
    return expr(f"xxhash64({', '.join(_ROW_POSITION_COLUMNS)})")


def row_salt() -> Column:
    """Return a salt for rows read directly from Parquet. It also distributes duplicate rows."""
    return hash_salt(*_ROW_POSITION_COLUMNS)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes for measured tables, or -1 if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
    return max(threshold, MEASURED_BROADCAST_BYTES) if threshold > 0 else -1


class LookupTable:
    """A table with one row per key, materialized once and measured to choose a join strategy.

    If the columns that a join needs are within :func:`broadcast_limit`, they are broadcast and
    the large side is not shuffled. Otherwise each lookup row is replicated once per salt that
    occurs with its key, and the join runs on key and salt, which spreads a hot key over many tasks.
    Adaptive query execution does neither here: it shuffles the large side before it knows the size
    of the small one, and it does not split a skewed join whose other side is an aggregate.

    ``totals`` are SQL aggregates over the table. They need no extra pass and are available
    by name in :attr:`totals`, along with ``n_rows``. Null results, such as an empty sum, become 0.
    """

    def __init__(self, table: DataFrame, *keys: str, **totals: str):
        self.keys = list(keys)
        for field in table.schema:
            if size_sql := _variable_size(field):
                totals[f"bytes_of_{field.name}"] = f"sum({size_sql})"
        self.table, metrics = measured(table, n_rows="count(*)", **totals)
        self.totals = {
            name: 0 if total is None else total for name, total in metrics.items()
        }
        self._sizes = self.totals

    def where(self, condition: str) -> LookupTable:
        """Filter the table by ``condition``, keeping the totals of the unfiltered table.

        A table that is too large to broadcast is measured again after filtering, as it may now fit.
        """
        table = self.table.where(condition)
        if self.fits(table.columns) or broadcast_limit(table.sparkSession) < 0:
            filtered = copy.copy(self)
            filtered.table = table
        else:
            filtered = LookupTable(table, *self.keys)
            filtered.totals = self.totals
        return filtered

    def fits(self, names: Sequence[str]) -> bool:
        """Return whether the named columns are known to be small enough to broadcast."""
        fixed_bytes = self._sizes["n_rows"] * (
            _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(names)
        )
        total_bytes = fixed_bytes + sum(
            self._sizes.get(f"bytes_of_{name}", 0) for name in names
        )
        return total_bytes <= broadcast_limit(self.table.sparkSession)

    def attach(
        self,
        rows: DataFrame,
        salt: Column | None,
        columns: Sequence[str] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to this table.

        ``columns`` are the lookup columns to add, all by default. ``salt`` must be a deterministic
        expression over ``rows`` with high cardinality within a hot key, or None if there is no skew.
        """
        requested = self.table.columns if columns is None else columns
        names = list(dict.fromkeys([*self.keys, *requested]))
        lookup = self.table.selectExpr(*names)
        if self.fits(names):
            return rows.join(broadcast(lookup), self.keys, how)
        if how in ("inner", "left_semi"):
            rows = self.prune(rows)
        if salt is None:
            return rows.join(lookup.hint("merge"), self.keys, how)
        salted = rows.withColumn("_salt", salt)
        replicated = (
            salted.select(*self.keys, "_salt")
            .distinct()
            .join(lookup.hint("merge"), self.keys)
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def prune(self, rows: DataFrame) -> DataFrame:
        """Drop unmatched ``rows`` with a semi join if the keys are small enough to broadcast."""
        if not self.fits(self.keys):
            return rows
        return rows.join(
            broadcast(self.table.select(*self.keys)), self.keys, "left_semi"
        )


def _variable_size(field: StructField) -> str | None:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"octet_length({field.name})"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # Short elements take up to six times as much space in Spark's row format as in text.
        return f"6L * octet_length(CAST({field.name} AS STRING))"
    return None
