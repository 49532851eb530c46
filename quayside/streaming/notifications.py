"""Streaming queries over landing area notifications: job run requests and hourly arrival counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.paths import feed, output_dir
from quayside.functions.times import hour_start
from quayside.operators.lineage import JOB_NAME
from quayside.session import new_work_dir
from quayside.sources.events import (
    filter_csv_arrivals,
    filter_new_events,
    with_first_seen_markers,
)
from quayside.sources.tables import stream_table
from quayside.streaming.batches import BatchTable, for_each_batch

LATE_MINUTES = 10

_REQUESTS_SCHEMA = (
    "event_id bigint, job_name string, input_path string, output_dir string,"
    " requested_at timestamp_ntz"
)
_COUNTS_SCHEMA = "feed string, hour_start timestamp_ntz, n_files bigint, total_bytes bigint, n_late bigint"


def request_runs(
    notifications: DataFrame,
    table_path: str,
    checkpoint: str,
    job_name: str = JOB_NAME,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate notifications and append one job run request per CSV file arrival."""
    table = BatchTable(table_path, _REQUESTS_SCHEMA)

    def write_requests(batch_df: DataFrame, batch_id: int) -> None:
        requests = filter_csv_arrivals(filter_new_events(batch_df)).select(
            "event_id",
            lit(job_name).alias("job_name"),
            expr("object_key AS input_path"),
            output_dir("object_key").alias("output_dir"),
            expr("received_at AS requested_at"),
        )
        table.write(requests, batch_id)

    return for_each_batch(
        with_first_seen_markers(notifications), write_requests, checkpoint, every
    )


def read_requests(spark: SparkSession, table_path: str) -> DataFrame:
    return BatchTable(table_path, _REQUESTS_SCHEMA).read(spark)


def trigger_runs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all notifications and return the resulting run requests."""
    root = new_work_dir(spark, "requests")
    notifications = stream_table(spark, tables_dir, "upload_events")
    request_runs(
        notifications, f"{root}/requests", f"{root}/checkpoint"
    ).awaitTermination()
    return read_requests(spark, f"{root}/requests")


def count_arrivals(
    notifications: DataFrame, table_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write each micro-batch's file, byte and late notification counts per feed and hour.

    Hourly windows never close, so a notification that is days late still counts toward its
    event-time window.
    """
    table = BatchTable(table_path, _COUNTS_SCHEMA)

    def write_counts(batch_df: DataFrame, batch_id: int) -> None:
        events = filter_new_events(batch_df).where(
            "event_name = 'created' AND object_key IS NOT NULL"
        )
        hour = hour_start("event_time").alias("hour_start")
        counts = events.groupBy(feed("object_key").alias("feed"), hour).agg(
            expr("count(*) AS n_files"),
            expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
            expr(
                f"count_if(received_at > event_time + INTERVAL {LATE_MINUTES} MINUTES) n_late"
            ),
        )
        table.write(counts, batch_id)

    return for_each_batch(
        with_first_seen_markers(notifications), write_counts, checkpoint, every
    )


def read_arrival_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Sum the per-batch counts into totals per feed and hour."""
    totals = (F.sum(name).alias(name) for name in ("n_files", "total_bytes", "n_late"))
    return (
        BatchTable(table_path, _COUNTS_SCHEMA)
        .read(spark)
        .groupBy("feed", "hour_start")
        .agg(*totals)
    )


def arrival_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all notifications and return the arrival counts per feed and hour."""
    root = new_work_dir(spark, "arrivals")
    notifications = stream_table(spark, tables_dir, "upload_events")
    count_arrivals(
        notifications, f"{root}/counts", f"{root}/checkpoint"
    ).awaitTermination()
    return read_arrival_counts(spark, f"{root}/counts")
