"""Tests that streaming results match batch results across incremental input and restarts."""

import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.sources.files import read_or_empty
from quayside.sources.tables import stream_table
from quayside.streaming import appends, conversions, notifications
from quayside.streaming.alerts import DeadlineMonitor
from tests import awkward
from tests.brute_force import jobs
from tests.brute_force.tables import Tables
from tests.helpers import assert_same_rows, run_concurrently, snapshot_mtimes

ARRIVAL_ORDER = {
    "upload_events": "received_at",
    "job_runs": "started_at",
    "uploads": "uploaded_at",
    "person_lines": "delivered_at",
}
N_INCREMENTS = 3


class StreamReplay:
    """Manage one stream's incrementally populated source tables and its output directories."""

    def __init__(self, spark, tables_dir: str, root: Path):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root
        self.output = f"{root}/state/output"
        self.checkpoint = f"{root}/state/checkpoint"

    def deliver(self, increment: int) -> None:
        for name, column in ARRIVAL_ORDER.items():
            rows = (
                pq.read_table(f"{self.tables_dir}/{name}.parquet")
                .sort_by(column)
                .to_pylist()
            )
            new_rows = rows[
                len(rows)
                * increment
                // N_INCREMENTS : len(rows)
                * (increment + 1)
                // N_INCREMENTS
            ]
            awkward.write_table(
                self.root, name, map(dict.values, new_rows), f"wave-{increment}"
            )

    def stream(self, table_name: str):
        return stream_table(self.spark, str(self.root), table_name)

    def forget_last_commit(self) -> None:
        """Delete the latest commit log entry to simulate a crash right after writing a batch."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()

    def data_files(self) -> dict:
        return {
            name: mtime
            for name, mtime in snapshot_mtimes(self.root / "state").items()
            if name.endswith(".parquet")
        }


def _start_conversions_stream(r: StreamReplay):
    events = r.stream("upload_events")
    query = conversions.convert_on_notification(
        events, r.tables_dir, r.output, r.checkpoint
    )
    return query, partial(conversions.read_conversions, r.spark, r.output)


def _start_requests_stream(r: StreamReplay):
    query = notifications.request_runs(
        r.stream("upload_events"), r.output, r.checkpoint
    )
    return query, partial(notifications.read_requests, r.spark, r.output)


def _counts(r: StreamReplay):
    query = notifications.count_arrivals(
        r.stream("upload_events"), r.output, r.checkpoint
    )
    return query, partial(notifications.read_arrival_counts, r.spark, r.output)


def _start_readings_stream(r: StreamReplay):
    feed_args = "meters", appends.METER_SCHEMA, "read_at"
    query = appends.append_feed(
        r.stream("uploads"), r.tables_dir, *feed_args, r.output, r.checkpoint
    )
    return query, lambda: read_or_empty(
        r.spark, r.output, appends.READINGS_SCHEMA
    ).drop("day", "batch_id")


def _start_persons_stream(r: StreamReplay):
    query = appends.append_persons(r.stream("person_lines"), r.output, r.checkpoint)
    return query, partial(appends.read_appended_persons, r.spark, r.output)


def _alerts(r: StreamReplay):
    monitor = DeadlineMonitor(r.spark, f"{r.root}/state")

    def finalize_alerts():
        monitor.finish()
        return monitor.alerts()

    return (
        monitor.start(r.stream("upload_events"), r.stream("job_runs")),
        finalize_alerts,
    )


STREAMS = {
    "ingest_on_arrival": _start_conversions_stream,
    "trigger_runs_stream": _start_requests_stream,
    "arrival_counts_stream": _counts,
    "feed_append_stream": _start_readings_stream,
    "persons_append_stream": _start_persons_stream,
    "unprocessed_alerts_stream": _alerts,
}


@pytest.fixture(scope="module")
def replayed(spark, awkward_tables, tmp_path_factory):
    """Return each stream's files before and after a restart with no new data, and its final rows."""

    def replay_stream(start_stream, replay):
        def run_to_completion():
            query, read_result = start_stream(replay)
            query.awaitTermination()
            return read_result

        for increment in range(N_INCREMENTS):
            replay.deliver(increment)
            run_to_completion()
            if increment < N_INCREMENTS - 1:
                replay.forget_last_commit()
                run_to_completion()
        files_before = replay.data_files()
        read_result = run_to_completion()
        return files_before, replay.data_files(), read_result().collect()

    replays = {
        n: StreamReplay(spark, awkward_tables, tmp_path_factory.mktemp(n))
        for n in STREAMS
    }
    return run_concurrently(
        {
            n: partial(replay_stream, start_stream, replays[n])
            for n, start_stream in STREAMS.items()
        }
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_across_restarts(replayed, awkward_tables, name):
    assert_same_rows(
        replayed[name].result()[2], getattr(jobs, name)(Tables(awkward_tables))
    )


@pytest.mark.parametrize("name", STREAMS)
def test_restart_without_new_data_writes_nothing(replayed, name):
    files_before, files_after, _ = replayed[name].result()
    assert files_before and files_after == files_before


def test_alert_fires_once_job_run_event_time_passes_deadline(spark, tmp_path):
    start_time = awkward.START
    later_time = awkward.START.replace(hour=5)
    uploads = [(1, "a.csv", start_time), (2, "b.csv", later_time)]
    events = [(n, "created", n, key, 1, ts, ts) for n, key, ts in uploads]
    runs = [(1, "ingest", "c.csv", None, "RUNNING", later_time, None, None)]
    awkward.write_table(tmp_path, "upload_events", events)
    awkward.write_table(tmp_path, "job_runs", runs)
    monitor = DeadlineMonitor(spark, f"{tmp_path}/state")
    streams = (
        stream_table(spark, str(tmp_path), name)
        for name in ("upload_events", "job_runs")
    )
    monitor.start(*streams).awaitTermination()
    assert [alert.object_key for alert in monitor.alerts().collect()] == ["a.csv"]


def test_deduplication_keeps_first_received_event_and_stores_only_ids_in_state(
    spark, tmp_path
):
    received_times = [awkward.START.replace(hour=hour) for hour in (5, 3, 4)]
    duplicates = [
        (7, "created", 1, f"{ts.hour}.csv", 1, awkward.START, ts)
        for ts in received_times
    ]
    awkward.write_table(tmp_path, "upload_events", duplicates)
    output = f"{tmp_path}/requests"
    checkpoint = f"{tmp_path}/checkpoint"
    events = stream_table(spark, str(tmp_path), "upload_events")
    notifications.request_runs(events, output, checkpoint).awaitTermination()
    assert_same_rows(
        notifications.read_requests(spark, output)[["input_path"]], [["3.csv"]]
    )
    (state_row,) = spark.read.format("statestore").load(checkpoint).collect()
    assert [
        value for value in (*state_row.key, *state_row.value) if value is not None
    ] == [7]


def test_upload_backlog_is_appended_in_multiple_micro_batches(
    spark, tmp_path, monkeypatch
):
    tables = awkward.build_landing_rows(
        [(f"meters/{n}.csv", f"meter_id\n{n}") for n in range(2)]
    )
    for index, upload in enumerate(tables.pop("uploads")):
        awkward.write_table(tmp_path, "uploads", [upload], f"part-{index}")
    for name, rows in tables.items():
        awkward.write_table(tmp_path, name, rows)
    monkeypatch.setattr(appends, "_UPLOAD_FILES_PER_BATCH", 1)
    readings = appends.feed_append_stream(spark, str(tmp_path))
    assert_same_rows(readings[["meter_id"]], [[0], [1]])
    batch_dirs = {Path(file).parent.name for file in readings.inputFiles()}
    assert batch_dirs == {"batch_id=0", "batch_id=1"}


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="upload_events"):
        stream_table(spark, str(tmp_path), "upload_events")


def test_brackets_in_directory_name_do_not_duplicate_rows(spark, tmp_path):
    for n in range(3):
        rows = [("persons.json", n + 1, awkward.START, "{}")]
        awkward.write_table(tmp_path / "tables [1]", "person_lines", rows, f"part-{n}")
    persons = appends.persons_append_stream(spark, f"{tmp_path}/tables [1]")
    assert sorted(row.line_no for row in persons.collect()) == [1, 2, 3]
