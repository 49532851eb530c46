"""Read landed CSV records as unparsed text with lineage columns, for tracing and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.functions.paths import base_name
from quayside.operators import lineage
from quayside.session import new_work_dir
from quayside.sinks.datasets import write_parquet
from quayside.sources.csv_scan import CsvScan
from quayside.sources.files import read_parquet
from quayside.sources.landing import Landing


def read_raw_records(landing: Landing) -> DataFrame:
    """Return ``object_key``, ``line_no`` and ``text`` for each record in the current CSV files."""
    scan = CsvScan(landing.of_format("csv").current())
    return scan.records("object_key").select("object_key", "line_no", "text")


def stamp_processed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw records with the run's processing timestamp."""
    records = read_raw_records(Landing.from_tables(spark, tables_dir))
    return lineage.with_processed_at(records, lineage.PINNED_RUN.processed_at)


def stamp_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw records with the base name of their source file."""
    records = read_raw_records(Landing.from_tables(spark, tables_dir))
    return lineage.with_source_file(records, base_name("object_key"))


def stamp_processing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw records with the name of the processing job."""
    records = read_raw_records(Landing.from_tables(spark, tables_dir))
    return lineage.with_processing_job(records, lineage.PINNED_RUN.job_name)


def count_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw records and return the number of rows written and the number read back."""
    records = read_raw_records(Landing.from_tables(spark, tables_dir))
    enriched = lineage.with_lineage(
        records, lineage.Run.starting(), base_name("object_key")
    )
    archive_path = new_work_dir(spark, "raw-records")
    rows_written = write_parquet(enriched, archive_path, "overwrite")
    return read_parquet(spark, archive_path, enriched.schema).agg(
        expr(f"{rows_written}L AS rows_written"), expr("count(*) AS rows_stored")
    )
