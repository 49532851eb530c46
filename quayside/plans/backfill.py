"""Outage recovery that converts only the files whose output is not up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.operators.lineage import Run
from quayside.plans.csv_job import convert_csv_uploads
from quayside.session import new_work_dir
from quayside.sources.directory import list_outputs, list_uploads, open_uploads
from quayside.sources.landing import Landing
from quayside.sources.outputs import with_folder_summary
from quayside.sources.tables import read_table


def backfill(
    landing: Landing, objects: DataFrame, output_root: str, run: Run
) -> DataFrame:
    """Convert the latest CSV upload for each output folder that is missing, unfinished or stale.

    ``objects`` lists the output root. Returns one row per folder written, with the ``reason``.
    """
    pending = _find_uploads_to_backfill(
        landing.of_format("csv").readable().uploads, objects
    )
    result = convert_csv_uploads(landing.with_uploads(pending), output_root, run)
    return result.files().select(
        "output_dir", "upload_id", "source_file", "reason", "rows_written"
    )


def backfill_folder(
    spark: SparkSession, landing_area: str, output_root: str, run: Run
) -> DataFrame:
    """Backfill from a landing folder, reading only the files whose output needs rebuilding."""
    storage.require_disjoint_paths(spark, landing_area, output_root)
    uploads = list_uploads(spark, landing_area).where("format = 'csv'")
    objects = list_outputs(spark, output_root)
    affected = uploads.join(
        _find_uploads_to_backfill(uploads, objects), "output_dir", "left_semi"
    )
    return backfill(open_uploads(affected, landing_area), objects, output_root, run)


def _find_uploads_to_backfill(uploads: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the uploads whose output is missing, unfinished or stale, with the ``reason``."""
    reason_sql = """CASE
        WHEN coalesce(n_data_files, 0) = 0 THEN 'missing'
        WHEN marked_at IS NULL THEN 'unfinished'
        WHEN marked_at < uploaded_at THEN 'stale'
    END AS reason"""
    joined = with_folder_summary(uploads, objects, "n_data_files", "marked_at")
    return joined.selectExpr(*uploads.columns, reason_sql).where("reason IS NOT NULL")


def backfill_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprocess the CSV files whose output is missing, unfinished or older than the file."""
    objects = read_table(spark, tables_dir, "output_objects")
    landing = Landing.from_tables(spark, tables_dir)
    return backfill(landing, objects, new_work_dir(spark, "backfill"), Run.starting())
