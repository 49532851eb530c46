"""Reports on schema and record changes when a CSV upload overwrites the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.operators.matching import with_adjacent_uploads
from quayside.sources.csv_scan import CsvScan
from quayside.sources.landing import Landing


def _scan_overwrites(landing: Landing) -> CsvScan:
    return CsvScan(landing.with_uploads(with_adjacent_uploads(landing.uploads)))


def _explode_by_overwrite(df: DataFrame, *columns: str) -> DataFrame:
    """Emit each row once per overwrite it belongs to: as new for its upload, as old for the next."""
    overwrite_id_expr = "IF(previous_upload_id IS NULL, NULL, upload_id)"
    stack_expr = f"stack(2, {overwrite_id_expr}, true, next_upload_id, false) AS (upload_id, is_new)"
    return df.selectExpr(*columns, stack_expr).where("upload_id IS NOT NULL")


def detect_schema_changes(landing: Landing) -> DataFrame:
    """Return one row per column that an overwrite added, removed, retyped or moved."""
    scan = _scan_overwrites(landing)
    columns = _explode_by_overwrite(
        scan.columns(),
        "lower(column_name) AS column_name",
        "struct(ordinal, data_type) AS shape",
    )
    change_expr = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN old.data_type != new.data_type THEN 'retyped'
        ELSE 'moved'
    END AS change"""
    return (
        columns.groupBy("upload_id", "column_name")
        .agg(
            expr("min(IF(is_new, NULL, shape)) AS old"),
            expr("min(IF(is_new, shape, NULL)) AS new"),
        )
        .where("old IS DISTINCT FROM new")
        .join(scan.files, "upload_id")
        .selectExpr(
            "upload_id",
            "column_name",
            "output_dir",
            "previous_upload_id",
            change_expr,
            "old.data_type AS old_type",
            "new.data_type AS new_type",
        )
    )


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how each overwrite changes its destination's schema."""
    return detect_schema_changes(
        Landing.from_tables(spark, tables_dir).of_format("csv")
    )


def count_record_changes(landing: Landing) -> DataFrame:
    """Count retained, added and removed records per overwrite, comparing lines as multisets."""
    scan = _scan_overwrites(landing)
    counts = (
        _explode_by_overwrite(
            scan.records("previous_upload_id", "next_upload_id"), "text"
        )
        .groupBy("upload_id", "text")
        .agg(expr("count_if(is_new) AS n_new"), expr("count_if(NOT is_new) AS n_old"))
        .groupBy("upload_id")
        .agg(expr("sum(least(n_new, n_old)) AS n_kept"), expr("sum(n_old) AS n_old"))
    )
    return (
        scan.files.where("previous_upload_id IS NOT NULL")
        .join(counts, "upload_id", "left")
        .fillna(0, ["n_kept", "n_old"])
        .selectExpr(
            "upload_id",
            "output_dir",
            "previous_upload_id",
            "object_key = previous_key AS same_key",
            "n_kept",
            "n_records - n_kept AS n_added",
            "n_old - n_kept AS n_lost",
        )
    )


def overwrite_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count record changes per overwrite to detect truncated files or output path collisions."""
    return count_record_changes(Landing.from_tables(spark, tables_dir).of_format("csv"))
