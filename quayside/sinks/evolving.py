"""A Parquet dataset with schema evolution: appends can add fields and widen types."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quayside import storage
from quayside.operators.fields import quoted
from quayside.operators.json_schema import (
    convert_if_needed,
    to_storage_type,
    widen_type,
)
from quayside.sinks.datasets import finish_rewrite, rewrite_dataset, write_parquet

log = logging.getLogger(__name__)

# Parquet's dataset-level schema file, and the metadata key from which Spark reads its schema.
_SUMMARY_FILE = "_common_metadata"
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"

_INFERRED_TYPE_KEY = "inferred_type"


class EvolvingDataset:
    """A dataset that stores its merged schema in the summary file, which Spark's reader prefers.

    Each column's metadata records its inferred type, so a field that has only held nulls can still
    take any type. Adding a field needs no rewrite. Changing a type rewrites the dataset, which can
    happen at most three times per field path. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._path = storage.qualify_path(spark, path)
        self._partition_by = partition_by
        finish_rewrite(spark, self._path)

    def inferred_schema(self) -> StructType:
        """Return the schema inferred from all appends so far, or an empty one for a new dataset."""
        pattern = f"{storage.escape_glob(self._path)}/{'*=*/' * len(self._partition_by)}*.parquet"
        if not storage.has_glob_match(self._spark, pattern):
            return StructType()
        filesystem, summary_path = storage.resolve_arrow_location(
            f"{self._path}/{_SUMMARY_FILE}"
        )
        if filesystem.get_file_info(summary_path).is_file:
            footer = pq.read_metadata(summary_path, filesystem=filesystem).metadata
            stored_schema = StructType.fromJson(
                json.loads(footer[_SPARK_SCHEMA_KEY.encode()])
            )
        else:
            stored_schema = self._spark.read.parquet(
                storage.escape_glob(self._path), mergeSchema=True
            ).schema
        return StructType([_to_inferred_field(field) for field in stored_schema])

    def make_room_for(self, incoming_schema: StructType) -> StructType:
        """Evolve the dataset to accept ``incoming_schema`` and return the merged inferred schema."""
        current_schema = self.inferred_schema()
        merged_schema = widen_type(current_schema, incoming_schema)
        conversions = {
            old.name: converted
            for old, new in zip(current_schema, merged_schema)
            if (
                converted := convert_if_needed(
                    col(quoted(old.name)), old.dataType, new.dataType
                )
            )
            is not None
        }
        if conversions:
            log.warning("Rewriting %s to widen %s", self._path, ", ".join(conversions))
            columns = [
                conversions.get(f.name, col(quoted(f.name))).alias(
                    f.name, metadata=f.metadata
                )
                for f in _to_storage_schema(merged_schema)[: len(current_schema)]
            ]
            rewrite_dataset(
                self._spark,
                self._path,
                _to_storage_schema(current_schema),
                lambda df: df.select(*columns),
                self._partition_by,
            )
        self._write_summary(_to_storage_schema(merged_schema))
        return merged_schema

    def append(self, df: DataFrame) -> int:
        """Append ``df``, which must match the dataset's storage types, and return the row count."""
        return write_parquet(df, self._path, "append", self._partition_by)

    def _write_summary(self, schema: StructType) -> None:
        filesystem, dataset_dir = storage.resolve_arrow_location(self._path)
        filesystem.create_dir(dataset_dir)
        temp_path = f"{dataset_dir}/_summary-{uuid.uuid4().hex}"
        arrow_schema = to_arrow_schema(schema).with_metadata(
            {_SPARK_SCHEMA_KEY: schema.json()}
        )
        pq.write_metadata(arrow_schema, temp_path, filesystem=filesystem)
        filesystem.move(temp_path, f"{dataset_dir}/{_SUMMARY_FILE}")


def _to_storage_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                f.name,
                to_storage_type(f.dataType),
                True,
                {_INFERRED_TYPE_KEY: f.json()},
            )
            for f in schema
        ]
    )


def _to_inferred_field(field: StructField) -> StructField:
    if _INFERRED_TYPE_KEY not in field.metadata:
        return field
    return StructField.fromJson(json.loads(field.metadata[_INFERRED_TYPE_KEY]))
