"""Checkpoint pipeline stages so that an interrupted run resumes after the last completed stage."""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.llm.inputs import read_corpus
from quayside.llm.scratch import materialize
from quayside.session import scratch_space

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FINISHED_MARKER = "_FINISHED"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    tables_dir: str,
    work_path: str,
) -> DataFrame:
    """Apply named stages to ``documents``, checkpointing each result under ``work_path``.

    An existing checkpoint is reused if the input files and the stage names up to that point are
    unchanged. Code changes are not detected, so use a new ``work_path`` after modifying a stage.
    Each attempt writes to a new subdirectory of its input's directory; nothing is overwritten or
    deleted.
    """
    docs = read_corpus(spark, tables_dir, "documents")
    stage_dir = f"{work_path.rstrip('/')}/{_table_fingerprint(docs)}"
    for name, stage in stages:
        if markers := storage.glob_paths(
            spark, f"{storage.escape_glob(stage_dir)}/{name}/*/{_FINISHED_MARKER}"
        ):
            stage_dir = posixpath.dirname(markers[0])
            docs = spark.read.parquet(storage.escape_glob(f"{stage_dir}/rows.parquet"))
        else:
            stage_dir = f"{stage_dir}/{name}/{uuid.uuid4().hex[:12]}"
            with scratch_space(spark):
                docs = materialize(
                    stage(spark, docs, tables_dir), f"{stage_dir}/rows.parquet"
                )
            storage.touch(spark, f"{stage_dir}/{_FINISHED_MARKER}")
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: %d rows%s",
                name,
                docs.count(),
                ", from an earlier run" * bool(markers),
            )
    return docs


def _table_fingerprint(table: DataFrame) -> str:
    """Hash a table's file metadata to detect added, replaced or removed files."""
    metadata = table.metadataColumn("_metadata")
    files = table.select(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return (
        files.distinct().selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))").first()[0]
    )
