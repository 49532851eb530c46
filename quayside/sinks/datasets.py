"""Write and rewrite a single Parquet dataset with Spark's built-in writer."""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import storage
from quayside.operators.checkpoints import observe_aggregates
from quayside.sources.files import read_or_empty, read_parquet

log = logging.getLogger(__name__)

# Marker files in a rewrite's staging directory: "ready" once the staged copy is complete,
# and "applied" once it has been written to the dataset.
_READY_MARKER = "ready"
_APPLIED_MARKER = "applied"
_LAYOUT_FILE = "layout.json"


def write_parquet(
    df: DataFrame, path: str, mode: str, partition_by: Sequence[str] = (), **options
) -> int:
    """Write ``df`` in ``overwrite`` or ``append`` mode and return the number of rows written.

    Rows are counted during the write to avoid a second pass.
    """
    df, observation = observe_aggregates(df, n_rows="count(*)")
    df.write.mode(mode).partitionBy(*partition_by).options(**options).parquet(path)
    rows_written = observation.get["n_rows"]
    log.info("Wrote %d records to %s", rows_written, path)
    return rows_written


def rewrite_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    change: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> int:
    """Rewrite a dataset with the ``change`` transform and return the number of rows written.

    An overwrite clears the target before reading it, so the new rows are first staged in a sibling
    directory. If the overwrite is interrupted, the next run completes it from the staged copy.
    """
    finish_rewrite(spark, path)
    transformed_df = change(read_or_empty(spark, path, schema))
    staging = storage.StagingFolder(
        spark, f"{_rewrite_prefix(spark, path)}{uuid.uuid4().hex}"
    )
    try:
        transformed_df.write.partitionBy(*partition_by).parquet(f"{staging.path}/rows")
    except Exception:
        staging.discard()
        raise
    filesystem, layout_path = storage.resolve_arrow_location(
        f"{staging.path}/{_LAYOUT_FILE}"
    )
    with filesystem.open_output_stream(layout_path) as file:
        file.write(
            json.dumps([transformed_df.schema.jsonValue(), list(partition_by)]).encode()
        )
    storage.touch(spark, f"{staging.path}/{_READY_MARKER}")
    rows_written = _apply_rewrite(spark, staging.path, path)
    staging.discard()
    return rows_written


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Complete any interrupted rewrite of the dataset at ``path``."""
    pattern = f"{storage.escape_glob(_rewrite_prefix(spark, path))}*/{_READY_MARKER}"
    for staging_dir in map(posixpath.dirname, storage.glob_paths(spark, pattern)):
        if not storage.exists(spark, f"{staging_dir}/{_APPLIED_MARKER}"):
            log.warning(
                "Restoring %s from %s, which is not needed afterwards",
                path,
                staging_dir,
            )
            _apply_rewrite(spark, staging_dir, path)


def _rewrite_prefix(spark: SparkSession, path: str) -> str:
    parent, name = posixpath.split(storage.qualify_path(spark, path))
    return f"{parent}/_{name}.rewrite-"


def _apply_rewrite(spark: SparkSession, copy: str, path: str) -> int:
    filesystem, layout_path = storage.resolve_arrow_location(f"{copy}/{_LAYOUT_FILE}")
    with filesystem.open_input_stream(layout_path) as file:
        schema, partition_by = json.loads(file.read())
    staged_df = read_parquet(spark, f"{copy}/rows", StructType.fromJson(schema))
    rows_written = write_parquet(
        staged_df, path, "overwrite", partition_by, partitionOverwriteMode="static"
    )
    storage.touch(spark, f"{copy}/{_APPLIED_MARKER}")
    return rows_written
