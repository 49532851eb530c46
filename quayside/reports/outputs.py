"""Output reports: freshness, folder health, storage size and load lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.functions.digests import multiset_digest, row_digest
from quayside.functions.paths import OUTPUT_SUFFIX
from quayside.operators.fields import quoted
from quayside.operators.lineage import LINEAGE_COLUMNS
from quayside.operators.ordering import RunningAggregate, with_running
from quayside.sources.landing import newest_per, read_uploads
from quayside.sources.outputs import summarize_folders, with_folder_summary
from quayside.sources.tables import read_table

# A folder needs compaction if it has more than FILE_COUNT_THRESHOLD data files
# and their mean size is below SMALL_FILE_BYTES.
FILE_COUNT_THRESHOLD = 10
SMALL_FILE_BYTES = 16 << 20


def audit_file_outputs(uploads: DataFrame, objects: DataFrame) -> DataFrame:
    """Report output existence, file count and staleness for each current input file."""
    latest_uploads = uploads.groupBy("object_key", "output_dir").agg(
        expr("max(uploaded_at) AS latest")
    )
    return with_folder_summary(
        latest_uploads, objects, "n_objects", "last_written_at"
    ).selectExpr(
        "object_key",
        "output_dir",
        "coalesce(n_objects, 0) AS n_files",
        "n_objects IS NOT NULL AS has_output",
        "last_written_at",
        "coalesce(latest > last_written_at, false) AS stale",
    )


def audit_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the output of every landed file."""
    return audit_file_outputs(
        read_uploads(spark, tables_dir), read_table(spark, tables_dir, "output_objects")
    )


def check_folder_health(objects: DataFrame) -> DataFrame:
    """Check each folder for damaged or incomplete writes and for small files that need compaction."""
    status_expr = f"""CASE
        WHEN n_data_files = 0 THEN 'no_data'
        WHEN n_empty_data_files > 0 THEN 'damaged'
        WHEN n_leftovers > 0 OR (endswith(output_dir, '{OUTPUT_SUFFIX}') AND marked_at IS NULL)
            THEN 'unfinished'
        ELSE 'ok'
    END AS status"""
    is_fragmented = f"n_data_files > {FILE_COUNT_THRESHOLD} AND data_bytes < n_data_files * {SMALL_FILE_BYTES}"
    return summarize_folders(objects).selectExpr(
        "output_dir AS folder",
        "n_data_files",
        "data_bytes",
        "n_leftovers",
        "marked_at IS NOT NULL AS has_marker",
        status_expr,
        f"{is_fragmented} AS needs_compaction",
    )


def output_folder_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the health of every folder under the output root."""
    return check_folder_health(read_table(spark, tables_dir, "output_objects"))


def compute_size_ratios(uploads: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute the output-to-input size ratio by feed and format, for up-to-date folders only."""
    return (
        newest_per(uploads, "output_dir")
        .join(summarize_folders(objects), "output_dir")
        .where("size_bytes > 0 AND data_written_at >= uploaded_at")
        .groupBy("feed", "format")
        .agg(
            expr("count(*) AS n_files"),
            expr("sum(size_bytes) AS input_bytes"),
            expr("sum(data_bytes) AS output_bytes"),
            expr("sum(data_bytes) / sum(size_bytes) AS size_ratio"),
        )
    )


def storage_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the size of the landed files with that of their Parquet output."""
    objects = read_table(spark, tables_dir, "output_objects")
    return compute_size_ratios(read_uploads(spark, tables_dir), objects)


def summarize_loads(df: DataFrame) -> DataFrame:
    """Return one row per load, flagging duplicates of the same source file's previous load."""
    data_columns = (quoted(name) for name in df.columns if name not in LINEAGE_COLUMNS)
    loads = (
        df.withColumn("_digest", row_digest(data_columns))
        .groupBy(*LINEAGE_COLUMNS)
        .agg(
            expr("count(*) AS rows_written"), multiset_digest("_digest").alias("digest")
        )
    )
    return with_running(
        loads,
        ["source_file"],
        ["processed_at", "processing_job"],
        load_no=RunningAggregate("sum", "1"),
        previous=RunningAggregate(
            "max", "struct(processed_at, processing_job, digest)", exclusive=True
        ),
    ).selectExpr(
        "source_file",
        "processed_at",
        "processing_job",
        "CAST(load_no AS INT) AS load_no",
        "rows_written",
        "digest <=> previous.digest AS repeats_previous",
    )


def load_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows each run appended to the staff dataset and flag duplicate loads."""
    return summarize_loads(read_table(spark, tables_dir, "staff_loaded"))
