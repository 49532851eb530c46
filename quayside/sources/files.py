"""Wrappers around Spark's built-in readers, for input with a single schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.storage import exists, is_file, escape_glob


def is_ignored_by_spark(path: str) -> bool:
    """Return whether Spark's readers would skip or fail on a file because of its name."""
    return bool(re.search(r"\A[_.]|:|\._COPYING_\Z", path.rpartition("/")[2]))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read a CSV file, or a directory of CSV files, with a header row.

    Types are inferred from all values; passing a ``schema`` skips that scan. Mismatched headers
    across files raise an error, whereas Spark's default would silently misalign the columns.
    """
    is_single_file = is_file(spark, path)
    if is_single_file and is_ignored_by_spark(path):
        raise ValueError(
            f"Spark's CSV reader cannot read {path}; leave out the schema and options"
        )
    defaults = {
        "header": True,
        "inferSchema": schema is None,
        "enforceSchema": is_single_file,
        "timeZone": "UTC",
    }
    return spark.read.options(**{**defaults, **options}).csv(
        escape_glob(path), schema=schema
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet dataset. A ``schema`` also keeps partition values like ``007`` as strings."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(escape_glob(path))


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return read_parquet(spark, path, schema)
    return spark.createDataFrame([], schema).limit(0)
