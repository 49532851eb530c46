"""Reports on landed Parquet files whose schemas may differ."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.logs import warn_if_nonempty
from quayside.session import new_work_dir
from quayside.sinks.datasets import write_parquet
from quayside.sources.landing import Landing
from quayside.sources.parquet_scan import parquet_files, parquet_rows

CONTACT_READ_TYPES = {
    "id": "bigint",
    "name": "string",
    "age": "numeral",
    "city": "string",
    "timestamp": "timestamp",
    "tags": "length",
}


def _read_current_parquet(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing.from_tables(spark, tables_dir).of_format("parquet").current()


def read_and_report(
    landing: Landing, read_types: Mapping[str, str], report_path: str
) -> DataFrame:
    """Read files into one DataFrame and write the list of unreadable files to ``report_path``."""
    df, unreadable_files = parquet_rows(landing, read_types)
    if n_files := write_parquet(unreadable_files, report_path, "overwrite"):
        warn_if_nonempty(
            f"{n_files} unreadable Parquet files, all listed in {report_path}",
            unreadable_files,
        )
    return df


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read contacts from all current Parquet files, reporting unreadable files separately."""
    landing = _read_current_parquet(spark, tables_dir)
    contacts = read_and_report(
        landing, CONTACT_READ_TYPES, new_work_dir(spark, "unreadable")
    )
    return contacts.withColumnsRenamed({"timestamp": "recorded_at", "tags": "n_tags"})


def compare_stored_types(landing: Landing) -> DataFrame:
    """List each column's stored types by feed, flagging type conflicts between files."""
    return (
        parquet_files(landing)
        .selectExpr(
            "upload_id",
            "feed",
            "n_records",
            "inline(columns) AS (column_name, data_type)",
        )
        .distinct()
        .groupBy("feed", "column_name", "data_type")
        .agg(
            expr("count(*) AS n_files"),
            expr("sum(n_records) AS n_rows"),
            expr("min(upload_id) AS first_upload_id"),
        )
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY feed, column_name) > 1 AS conflicts"
        )
    )


def parquet_schema_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the column types of each feed's current Parquet files."""
    return compare_stored_types(_read_current_parquet(spark, tables_dir))
