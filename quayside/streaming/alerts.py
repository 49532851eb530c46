"""Streaming alerts for CSV uploads that are not converted before their deadline.

A watermarked stream-stream join would drop notifications that arrive days late. Instead, runs are
stored in a table, and each event stays pending until the run stream advances past its deadline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import utc_literal
from quayside.operators.matching import with_converted_at
from quayside.reports.deliveries import DEADLINE_MINUTES
from quayside.session import new_work_dir
from quayside.sources.events import (
    filter_csv_arrivals,
    filter_new_events,
    with_first_seen_markers,
)
from quayside.sources.tables import stream_table
from quayside.streaming.batches import BatchTable, for_each_batch

_EVENT_COLUMNS = ("event_id", "object_key", "event_time", "deadline")
_EVENT_SCHEMA = "event_id bigint, object_key string, event_time timestamp_ntz, deadline timestamp_ntz"
_RUN_COLUMNS = ("run_id", "input_path", "state", "started_at", "ended_at")
_RUN_SCHEMA = (
    "run_id bigint, input_path string, state string,"
    " started_at timestamp_ntz, ended_at timestamp_ntz"
)


class DeadlineMonitor:
    """Monitors notifications and job runs for missed deadlines. Expects runs in start-time order.

    Each micro-batch writes to tables under ``root``: ``received`` (input events and runs),
    ``alerts`` (raised alerts), ``withdrawn`` (retracted alerts) and ``waiting`` (pending events
    carried over to the next batch).
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._checkpoint = f"{root}/checkpoint"
        self._received = BatchTable(
            f"{root}/received", f"{_EVENT_SCHEMA}, {_RUN_SCHEMA}"
        )
        self._waiting = BatchTable(f"{root}/waiting", _EVENT_SCHEMA)
        self._alerts = BatchTable(f"{root}/alerts", _EVENT_SCHEMA)
        self._withdrawn = BatchTable(f"{root}/withdrawn", "event_id bigint")

    def start(
        self, notifications: DataFrame, runs: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query over both streams, resuming from the checkpoint if one exists."""
        deadline = expr(f"event_time + INTERVAL {DEADLINE_MINUTES} MINUTES")
        marked_events = with_first_seen_markers(notifications)
        events_and_runs = marked_events.unionByName(
            runs.select(*_RUN_COLUMNS), allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Events and runs are read separately, so persist to update the stream state only once.
            batch_df.persist()
            try:
                events = filter_new_events(
                    batch_df.where("event_id IS NOT NULL").select(
                        *marked_events.columns
                    )
                )
                csv_events = filter_csv_arrivals(events).withColumn(
                    "deadline", deadline
                )
                received = csv_events.select(*_EVENT_COLUMNS).unionByName(
                    batch_df.where("event_id IS NULL").select(*_RUN_COLUMNS),
                    allowMissingColumns=True,
                )
                self._received.write(received, batch_id)
            finally:
                batch_df.unpersist()
            self._waiting.write(self._decide(batch_id, streams_ended=False), batch_id)

        return for_each_batch(events_and_runs, process_batch, self._checkpoint, every)

    def finish(self) -> None:
        """Evaluate all pending events. Call this once no more runs will be reported.

        Alerts are written under the next batch ID, so they are overwritten if the streams resume.
        """
        if (batch_id := self._waiting.last_batch_id(self._spark)) is not None:
            self._decide(batch_id + 1, streams_ended=True)

    def alerts(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        withdrawn = self._withdrawn.read(self._spark)
        return self._alerts.read(self._spark).join(withdrawn, "event_id", "left_anti")

    def _decide(self, batch_id: int, streams_ended: bool) -> DataFrame:
        """Write a batch's alerts using only stored inputs, and return the events not yet due."""
        spark = self._spark
        batch_df = self._received.read_batch(spark, batch_id)
        pending_events = self._waiting.read_batch(spark, batch_id - 1)
        combined_df = batch_df.unionByName(pending_events, allowMissingColumns=True)
        min_event_time, max_started_at, has_negative_duration = combined_df.selectExpr(
            "min(event_time)", "max(started_at)", "bool_or(ended_at < started_at)"
        ).first()
        events = combined_df.where("event_id IS NOT NULL").select(*_EVENT_COLUMNS)
        is_due = lit(streams_ended)
        if max_started_at:
            is_due |= col("deadline") < utc_literal(max_started_at)

        # The time predicate is pushed down to the scan, which skips the files of older runs.
        runs = self._received.read(spark, before=batch_id + 1)
        runs = runs.where(
            col("started_at") >= utc_literal(min_event_time)
            if min_event_time
            else "false"
        )
        due_events = _with_served_flag(events.where(is_due), runs)
        self._alerts.write(
            due_events.where("NOT served").select(*_EVENT_COLUMNS), batch_id
        )
        if has_negative_duration and batch_id > 0:
            # A run with ended_at < started_at can meet a deadline that has already expired.
            previous_alerts = _with_served_flag(
                self._alerts.read(spark, before=batch_id), batch_df
            )
            self._withdrawn.write(
                previous_alerts.where("served").select("event_id"), batch_id
            )
        return events.where(~is_due)


def _with_served_flag(events: DataFrame, runs: DataFrame) -> DataFrame:
    served_expr = "coalesce(converted_at <= deadline, false) AS served"
    return with_converted_at(events, runs).selectExpr("*", served_expr)


def unprocessed_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all available notifications and runs and return the alerts."""
    monitor = DeadlineMonitor(spark, new_work_dir(spark, "alerts"))
    notifications = stream_table(spark, tables_dir, "upload_events")
    monitor.start(
        notifications, stream_table(spark, tables_dir, "job_runs")
    ).awaitTermination()
    monitor.finish()
    return monitor.alerts()
