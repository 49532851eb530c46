"""Streaming CSV conversion triggered by upload notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.lineage import JOB_NAME, Run
from quayside.operators.lookup import LookupTable
from quayside.plans.csv_job import convert_csv_uploads
from quayside.session import new_work_dir
from quayside.sources.landing import Landing, newest_per
from quayside.sources.tables import stream_table
from quayside.streaming.batches import BatchTable, for_each_batch

# The ledger makes notification order irrelevant, so a backlog can be committed incrementally.
NOTIFICATION_FILES_PER_BATCH = 100

_LEDGER_SCHEMA = (
    "output_dir string, upload_id bigint, uploaded_at timestamp_ntz, source_file string,"
    " schema_text string, n_rows bigint"
)


def _get_ledger_table(output_root: str) -> BatchTable:
    return BatchTable(f"{output_root.rstrip('/')}/_ledger/conversions", _LEDGER_SCHEMA)


def convert_on_notification(
    notifications: DataFrame,
    tables_dir: str,
    output_root: str,
    checkpoint: str,
    job_name: str = JOB_NAME,
    every: str | None = None,
) -> StreamingQuery:
    """Convert each CSV upload on notification, unless its output has the same or a newer upload.

    A ledger under ``output_root`` tracks the current upload in each output directory. It is
    updated only after a batch's output is written, so an interrupted batch is fully reprocessed.
    Each batch shuffles only the uploads and ledger rows relevant to it.
    """
    ledger = _get_ledger_table(output_root)

    def convert_batch(events: DataFrame, batch_id: int) -> None:
        landing = Landing.from_tables(events.sparkSession, tables_dir).of_format("csv")
        batch_uploads = LookupTable(events.distinct(), "upload_id").attach(
            landing.uploads, salt=None
        )
        candidates = LookupTable(newest_per(batch_uploads, "output_dir"), "output_dir")
        current_versions = (
            candidates.prune(ledger.read(events.sparkSession, before=batch_id))
            .groupBy("output_dir")
            .agg(expr("max(struct(uploaded_at, upload_id)) AS held"))
        )
        pending_uploads = landing.narrowed_to(
            candidates.table.join(current_versions, "output_dir", "left")
            .where("held IS NULL OR struct(uploaded_at, upload_id) > held")
            .drop("held")
        )
        if pending_uploads is not None:
            converted_files = convert_csv_uploads(
                pending_uploads, output_root, Run.starting(job_name)
            ).files()
            columns = [
                "output_dir",
                "upload_id",
                "uploaded_at",
                "source_file",
                "schema_text",
            ]
            ledger.write(
                converted_files.selectExpr(*columns, "rows_written AS n_rows"), batch_id
            )

    created_events = notifications.where("event_name = 'created'").select("upload_id")
    return for_each_batch(created_events, convert_batch, checkpoint, every)


def read_conversions(spark: SparkSession, output_root: str) -> DataFrame:
    """Return the ledger entry for the latest upload in each output directory."""
    return newest_per(_get_ledger_table(output_root).read(spark), "output_dir").drop(
        "uploaded_at"
    )


def ingest_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all notifications, convert their CSV files and return one row per output directory."""
    root = new_work_dir(spark, "arrived")
    notifications = stream_table(
        spark, tables_dir, "upload_events", NOTIFICATION_FILES_PER_BATCH
    )
    output = f"{root}/output"
    checkpoint = f"{root}/checkpoint"
    convert_on_notification(
        notifications, tables_dir, output, checkpoint
    ).awaitTermination()
    return read_conversions(spark, output)
