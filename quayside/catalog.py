"""Registry of built-in queries. Each takes a Spark session and the input table directory."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    backfill,
    csv_job,
    feed_union,
    feeds,
    gzip_job,
    json_job,
    maintenance,
    mixed_job,
    multiline_job,
    persons,
    raw_records,
)
from quayside.reports import (
    csv_quality,
    csv_schemas,
    deliveries,
    json_files,
    landing,
    outputs,
    overwrites,
    parquet_files,
    runs,
)
from quayside.streaming import alerts, appends, conversions, notifications

Query = Callable[[SparkSession, str], DataFrame]

TOPICS: dict[str, tuple[Query, ...]] = {
    "Conversion": (
        csv_job.csv_to_parquet,
        json_job.json_to_parquet,
        json_job.json_job_schema,
        mixed_job.ingest_mixed_formats,
        mixed_job.mixed_formats_rows,
        gzip_job.csv_gzip_to_parquet,
        multiline_job.csv_multiline_to_parquet,
        backfill.backfill_outputs,
    ),
    "Feeds and stored datasets": (
        feeds.feed_to_parquet,
        feeds.feed_quarantine,
        feeds.feed_merge_by_source_file,
        feed_union.feed_union_to_parquet,
        persons.flatten_terms,
        persons.persons_upsert,
        maintenance.parquet_append,
        maintenance.parquet_overwrite,
        maintenance.compact_dataset,
        maintenance.cleanup_outputs,
    ),
    "Raw records": (
        raw_records.stamp_processed_at,
        raw_records.stamp_source_file,
        raw_records.stamp_processing_job,
        raw_records.count_output,
    ),
    "Streams": (
        conversions.ingest_on_arrival,
        notifications.trigger_runs_stream,
        notifications.arrival_counts_stream,
        appends.feed_append_stream,
        appends.persons_append_stream,
        alerts.unprocessed_alerts_stream,
    ),
    "The landing area": (
        landing.detect_formats,
        landing.route_outputs,
        landing.count_input,
        landing.content_format_check,
        landing.duplicate_uploads,
    ),
    "CSV files": (
        csv_schemas.schema_report,
        csv_schemas.schema_infer_sampled,
        csv_schemas.feed_schema_merge,
        csv_schemas.csv_header_check,
        csv_schemas.csv_scan_separators,
        csv_schemas.column_profile_approx,
        csv_quality.preview_rows,
        csv_quality.csv_misread_report,
        csv_quality.csv_inference_loss,
        csv_quality.csv_type_outliers,
        overwrites.schema_drift,
        overwrites.overwrite_changes,
    ),
    "JSON and Parquet files": (
        json_files.json_scan_document,
        json_files.json_scan_recursive,
        json_files.select_fields,
        json_files.unify_records,
        parquet_files.parquet_scan,
        parquet_files.parquet_schema_conflicts,
    ),
    "Output and runs": (
        outputs.audit_outputs,
        outputs.output_folder_health,
        outputs.storage_savings,
        outputs.load_lineage,
        deliveries.end_to_end_check,
        deliveries.trigger_gaps,
        deliveries.ingest_latency_approx,
        runs.job_run_metrics,
        runs.run_concurrency,
        runs.retry_chains,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for topic in TOPICS.values() for query in topic
}


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none.

    The SQL files are stored next to the query modules. They run against views of the input tables
    and define the expected result of the Spark implementation.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
