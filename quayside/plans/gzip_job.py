"""The CSV job for gzip-compressed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.paths import has_extension
from quayside.operators.lineage import Run
from quayside.plans.csv_job import convert_and_account
from quayside.session import new_work_dir
from quayside.sources.gzip_scan import decompress_archives
from quayside.sources.landing import Landing


def convert_archives(landing: Landing, output_root: str, run: Run) -> DataFrame:
    """Convert the ``.csv.gz`` uploads and return the outcome of each.

    A corrupt archive fails as a whole: none of its records are written. Other files are unaffected.
    """
    archives = decompress_archives(
        landing.where(has_extension("object_key", ".csv.gz"))
    )
    outcomes, _ = convert_and_account(archives, output_root, run)
    return outcomes.select(
        "upload_id", "output_dir", "status", "schema_text", "rows_read"
    )


def csv_gzip_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the compressed CSV files and report which archives are valid or corrupt."""
    landing = Landing.from_tables(spark, tables_dir)
    return convert_archives(landing, new_work_dir(spark, "gzip"), Run.starting())
