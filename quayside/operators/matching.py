"""As-of matching of uploads, notifications and runs without a per-key cross join.

Each match is a running aggregate over a single timeline, which avoids work that is quadratic in
the rows of a key and spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.operators.ordering import RunningAggregate, with_running


def with_adjacent_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that share an ``output_dir``, each with its previous and next upload.

    Adds ``previous_upload_id``, ``previous_key`` and ``next_upload_id``.
    """
    version = "struct(uploaded_at, upload_id, object_key)"
    aggregates = {
        "older": RunningAggregate("max", version, exclusive=True),
        "newer": RunningAggregate("min", version, exclusive=True, backward=True),
    }
    return (
        with_running(
            uploads, ["output_dir"], ["uploaded_at", "upload_id"], **aggregates
        )
        .selectExpr(
            *uploads.columns,
            "older.upload_id AS previous_upload_id",
            "older.object_key AS previous_key",
            "newer.upload_id AS next_upload_id",
        )
        .where("previous_upload_id IS NOT NULL OR next_upload_id IS NOT NULL")
    )


def match_runs_to_uploads(runs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Match each ``run_id`` to the latest ``upload_id`` of its input as of the run's start."""
    versions = uploads.selectExpr("object_key", "uploaded_at AS time", "upload_id")
    run_starts = runs.where("input_path IS NOT NULL").selectExpr(
        "input_path AS object_key", "started_at AS time", "run_id"
    )
    timeline = versions.unionByName(run_starts, allowMissingColumns=True)
    version = RunningAggregate(
        "max", "IF(run_id IS NULL, struct(time, upload_id), NULL)"
    )
    # Nulls sort first, so an upload precedes runs that start at the same timestamp.
    return (
        with_running(
            timeline, ["object_key"], ["time", "run_id", "upload_id"], version=version
        )
        .where("run_id IS NOT NULL AND version IS NOT NULL")
        .select("run_id", "version.upload_id")
    )


def with_converted_at(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the earliest end time of the file's successful runs started at or after each event."""
    successful_runs = runs.where(
        "state = 'SUCCEEDED' AND input_path IS NOT NULL"
    ).selectExpr(
        "input_path AS object_key", "started_at AS event_time", "run_id", "ended_at"
    )
    timeline = events.unionByName(successful_runs, allowMissingColumns=True)
    order_by = ["event_time", "run_id", "event_id"]
    first_end = RunningAggregate("min", "ended_at", backward=True)
    return (
        with_running(timeline, ["object_key"], order_by, converted_at=first_end)
        .where("run_id IS NULL")
        .select(*events.columns, "converted_at")
    )
