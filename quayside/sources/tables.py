"""The Parquet tables that describe a landing area, its job runs and its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.storage import exists, escape_glob

SCHEMAS = {
    "uploads": "upload_id bigint, object_key string, uploaded_at timestamp_ntz,"
    " size_bytes bigint, content_type string",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "upload_blobs": "upload_id bigint, content binary",
    "person_lines": "file_path string, line_no bigint, delivered_at timestamp_ntz,"
    " line_text string",
    "staff_loaded": "name string, age int, city string, department string,"
    " processed_at timestamp_ntz, source_file string, processing_job string",
    "upload_events": "event_id bigint, event_name string, upload_id bigint, encoded_key string,"
    " size_bytes bigint, event_time timestamp_ntz, received_at timestamp_ntz",
    "job_runs": "run_id bigint, job_name string, input_path string, previous_run_id bigint,"
    " state string, started_at timestamp_ntz, ended_at timestamp_ntz, error_message string",
    "output_objects": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
}

# By default, file stream sources skip files more than a week older than the latest one.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(tables_dir)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first.

    By default all pending files form one micro-batch, so their rows may be in any order.
    """
    if not exists(spark, f"{tables_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{tables_dir} has no table {name}")
    # Without recursiveFileLookup, Spark reads files multiple times if their paths contain brackets.
    options = {"maxFileAge": MAX_FILE_AGE, "recursiveFileLookup": True}
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{escape_glob(tables_dir)}/{{{name}.parquet}}")
