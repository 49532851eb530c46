"""Convert a landing area of CSV, JSON and Parquet files, using each file's format and schema."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from quayside import storage
from quayside.functions.value_paths import format_value_paths
from quayside.logs import log_rows, logged_job, warn_if_nonempty
from quayside.operators.checkpoints import eager_checkpoint
from quayside.operators.lineage import LINEAGE_COLUMNS, PINNED_RUN, Run
from quayside.operators.lookup import LookupTable
from quayside.operators.parts import PartitionPlan
from quayside.plans.file_job import REPORT_COLUMNS, convert_csv_file, destination_of
from quayside.plans.staging import stage_csv, stage_json, stage_parquet, with_status
from quayside.session import scratch_space, new_work_dir
from quayside.sinks.converters import input_fields
from quayside.sinks.folders import FolderSink, WrittenFolders
from quayside.sources.csv_scan import CsvScan
from quayside.sources.directory import read_file, read_landing
from quayside.sources.json_scan import JsonScan
from quayside.sources.landing import Landing
from quayside.sources.parquet_scan import parquet_files

_OUTCOME_COLUMNS = (
    "upload_id",
    "object_key",
    "source_file",
    "format",
    "output_dir",
    "status",
)
_RECORD_TEXT_SCHEMA = (
    "output_dir string, record_text string,"
    " processed_at timestamp_ntz, source_file string, processing_job string"
)


def run_mixed_job(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    output_root: str,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Convert a single file of any format, or all files under a directory, and return a report.

    In a directory, an unreadable file is reported without blocking the others. If the input is
    a single unreadable file, the run fails.
    """
    run = Run.starting(job_name, processed_at)
    with logged_job(job_name, input_path, output_root), scratch_space(spark):
        if storage.is_file(spark, input_path):
            return _convert_file(spark, input_path, output_root, run)
        storage.require_disjoint_paths(spark, input_path, output_root)
        report = convert_landing(read_landing(spark, input_path), output_root, run)
        return report.select(*REPORT_COLUMNS, "truncated_columns")


def _convert_file(
    spark: SparkSession, path: str, output_root: str, run: Run
) -> DataFrame:
    if path.lower().endswith((".csv", ".csv.gz")):
        report = convert_csv_file(spark, path, output_root, run).report(spark)
        return report.withColumn("truncated_columns", array().cast("array<string>"))
    storage.require_disjoint_paths(
        spark, path, destination_of(spark, path, output_root)
    )
    report = convert_landing(read_file(spark, path), output_root, run)
    if report.first().status == "failed":
        raise ValueError(
            f"{path} is not whole Parquet, JSON Lines, a JSON object or an array of such"
        )
    return report.select(*REPORT_COLUMNS, "truncated_columns")


def convert_landing(landing: Landing, output_root: str, run: Run) -> DataFrame:
    """Convert all uploads and return a per-upload report, which is also saved with the output."""
    files, written = _convert(landing, output_root, run)
    outcomes = files.selectExpr(*_OUTCOME_COLUMNS, "n_records AS rows_read")
    skipped = landing.uploads.where("format IS NULL").withColumn(
        "status", lit("skipped")
    )
    outcomes = outcomes.unionByName(
        skipped.select(*_OUTCOME_COLUMNS), allowMissingColumns=True
    )
    folders = written.folders.drop("rows_read", "n_parts")
    converted = outcomes.where("status = 'written'").join(folders, "output_dir")
    unconverted = outcomes.where("status != 'written'").selectExpr(
        "*", "0L AS rows_written"
    )
    report = written.keep_report(
        unconverted.unionByName(converted, allowMissingColumns=True)
    )
    superseded = report.where("status = 'superseded'").select(
        "object_key", "output_dir"
    )
    log_rows("Files that share their folder with a newer one", superseded)
    warn_if_nonempty(
        "Unreadable files", report.where("status = 'failed'").select("object_key")
    )
    return report


def _convert(
    landing: Landing, output_root: str, run: Run
) -> tuple[DataFrame, WrittenFolders]:
    csv_scan = CsvScan(landing.of_format("csv"))
    json_scan = JsonScan(landing.of_format("json"), other_bytes=csv_scan.n_bytes)
    with FolderSink(landing.uploads.sparkSession, output_root) as sink:
        parquet, parquet_parts = _stage_parquet_files(
            sink, landing.of_format("parquet"), run
        )
        files = _decide(csv_scan.files, json_scan.files, parquet)

        def get_files_to_write(file_format: str) -> LookupTable:
            return files.where(f"status = 'written' AND format = '{file_format}'")

        csv_scan = csv_scan.with_files(get_files_to_write("csv"))
        return files.table, sink.publish(
            stage_csv(sink, csv_scan, schemas=None, run=run)
            .unionByName(stage_json(sink, json_scan, get_files_to_write("json"), run))
            .unionByName(get_files_to_write("parquet").attach(parquet_parts, None, []))
        )


def _stage_parquet_files(
    sink: FolderSink, landing: Landing, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Stage Parquet files before selecting which to publish, as only decoding validates them."""
    files = LookupTable(
        parquet_files(landing).drop("columns"), "upload_id", n_bytes="sum(n_bytes)"
    )
    partition_plan = PartitionPlan.of(
        sink.spark, files.totals["n_bytes"], files.totals["n_rows"]
    )
    files_with_footer = files.table.where("n_records IS NOT NULL")
    parts = eager_checkpoint(
        stage_parquet(sink, landing, files_with_footer, partition_plan, run)
    )
    validity = parts.groupBy("upload_id").agg(
        expr("bool_and(file IS NOT NULL) AS is_whole")
    )
    validated = files.table.join(validity, "upload_id", "left")
    return (
        validated.withColumn("n_records", expr("IF(is_whole, n_records, NULL)")),
        parts,
    )


def _decide(csv: DataFrame, json: DataFrame, parquet: DataFrame) -> LookupTable:
    """Union the file metadata of all formats and assign each file a ``status``."""
    if "readable" in csv.columns:
        csv = csv.withColumn("n_records", expr("IF(readable, n_records, NULL)"))
    files = csv.unionByName(json, allowMissingColumns=True)
    files = files.unionByName(parquet, allowMissingColumns=True)
    return LookupTable(
        with_status(eager_checkpoint(files), "n_records IS NOT NULL"), "upload_id"
    )


def _format_record_batch(output_dir: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = ((name, batch[field.name]) for name, field in input_fields(batch.schema))
    return pa.record_batch(
        {
            "output_dir": pa.repeat(output_dir, len(batch)),
            "record_text": format_value_paths(columns, len(batch)),
            **{name: batch[name] for name in LINEAGE_COLUMNS},
        }
    )


def ingest_mixed_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every landed file according to its format and return its status and row counts."""
    landing = Landing.from_tables(spark, tables_dir)
    report = convert_landing(landing, new_work_dir(spark, "mixed"), Run.starting())
    return report.select(*_OUTCOME_COLUMNS, "rows_read", "rows_written").drop(
        "object_key"
    )


def mixed_formats_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every landed file and return the typed values written for JSON and Parquet inputs."""
    landing = Landing.from_tables(spark, tables_dir)
    files, written = _convert(landing, new_work_dir(spark, "mixed"), PINNED_RUN)
    non_csv_files = files.where("status = 'written' AND format != 'csv'")
    folders = written.folders.join(non_csv_files, "output_dir", "left_semi")
    return replace(written, folders=folders).read(
        _format_record_batch, _RECORD_TEXT_SCHEMA
    )
