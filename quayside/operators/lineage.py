"""Lineage columns recording each row's processing time, source file and job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from quayside.functions.paths import decode_uri
from quayside.functions.times import utc_literal
from quayside.operators.fields import quoted

# The lineage columns, in output order.
LINEAGE_COLUMNS = ("processed_at", "source_file", "processing_job")

JOB_NAME = "ingest"


@dataclass(frozen=True)
class Run:
    """Lineage values shared by all rows of a run. A naive ``processed_at`` is treated as UTC."""

    job_name: str
    processed_at: datetime

    @classmethod
    def starting(
        cls, job_name: str = JOB_NAME, processed_at: datetime | None = None
    ) -> Run:
        """Create the metadata for a new run. ``processed_at`` defaults to the current time."""
        return cls(job_name, processed_at or datetime.now(timezone.utc))


# Run metadata with a fixed timestamp, for reproducible results.
PINNED_RUN = Run(JOB_NAME, datetime(2025, 1, 1))


def with_processed_at(df: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Add the UTC processing time as a literal, so it is the same across all Spark actions."""
    return df.withColumn(
        "processed_at", utc_literal(processed_at or datetime.now(timezone.utc))
    )


def with_source_file(df: DataFrame, file_name: Column | None = None) -> DataFrame:
    """Add the base name of each row's source file, by default from Spark's file metadata."""
    source_file = decode_uri("_metadata.file_name") if file_name is None else file_name
    return df.withColumn("source_file", source_file)


def with_processing_job(df: DataFrame, job_name: str) -> DataFrame:
    """Add the job name as ``processing_job``."""
    return df.withColumn("processing_job", lit(job_name))


def with_lineage(
    df: DataFrame, run: Run, source_file: Column | None = None
) -> DataFrame:
    """Append the lineage columns, replacing input columns of the same name (case-insensitive)."""
    data_columns = [
        quoted(name) for name in df.columns if name.lower() not in LINEAGE_COLUMNS
    ]
    enriched = with_processed_at(with_source_file(df, source_file), run.processed_at)
    return with_processing_job(enriched, run.job_name).select(
        *data_columns, *LINEAGE_COLUMNS
    )
