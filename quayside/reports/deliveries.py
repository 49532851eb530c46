"""Track files from upload through notification and job run to output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.functions.paths import feed
from quayside.functions.times import micros_between
from quayside.operators.checkpoints import measured
from quayside.operators.lookup import LookupTable, hash_salt
from quayside.operators.matching import match_runs_to_uploads, with_converted_at
from quayside.operators.ordering import keep_first_per_key
from quayside.reports.runs import FAILED_STATES
from quayside.sources.events import filter_csv_arrivals, deduplicate_events
from quayside.sources.landing import newest_per, read_uploads
from quayside.sources.outputs import with_folder_summary
from quayside.sources.tables import read_table

log = logging.getLogger(__name__)

# Maximum time allowed from upload to completed conversion.
DEADLINE_MINUTES = 10


@dataclass(frozen=True)
class EndToEndResult:
    """A ``verdict`` for every current file, with pass and fail counts."""

    verdicts: DataFrame
    n_passed: int
    n_failed: int

    @property
    def passed(self) -> bool:
        return self.n_failed == 0


def check_end_to_end(
    uploads: DataFrame, runs: DataFrame, output_objects: DataFrame
) -> EndToEndResult:
    """Check that each current file's first finished run succeeded on time and output exists."""
    upload_metadata = uploads.select(
        "object_key", "upload_id", "uploaded_at", "output_dir"
    )
    latest_uploads = LookupTable(
        newest_per(upload_metadata, "object_key"), "object_key"
    )
    finished_runs = runs.where(f"state = 'SUCCEEDED' OR state IN {FAILED_STATES}")
    candidate_runs = (
        latest_uploads.attach(
            finished_runs.withColumnRenamed("input_path", "object_key"),
            hash_salt("run_id"),
        )
        .where("started_at >= uploaded_at")
        .where(f"ended_at <= uploaded_at + INTERVAL {DEADLINE_MINUTES} MINUTES")
        .select("upload_id", "ended_at", "run_id", "state")
    )
    first_runs = keep_first_per_key(
        candidate_runs, ["upload_id"], ["ended_at", "run_id"]
    )
    verdict_expr = """CASE
        WHEN run_id IS NULL THEN 'not_completed'
        WHEN state != 'SUCCEEDED' THEN 'job_failed'
        WHEN n_objects IS NULL THEN 'no_output'
        ELSE 'passed'
    END AS verdict"""
    verdicts, metrics = measured(
        with_folder_summary(latest_uploads.table, output_objects, "n_objects")
        .join(first_runs, "upload_id", "left")
        .selectExpr("upload_id", "object_key", "run_id", "state", verdict_expr),
        n_passed="count_if(verdict = 'passed')",
        n_failed="count_if(verdict != 'passed')",
    )
    result = EndToEndResult(verdicts, **metrics)
    status = "passed" if result.passed else "failed"
    log.info(
        "Check %s: %d files passed, %d failed", status, result.n_passed, result.n_failed
    )
    return result


def check_tables(spark: SparkSession, tables_dir: str) -> EndToEndResult:
    runs = read_table(spark, tables_dir, "job_runs")
    output_objects = read_table(spark, tables_dir, "output_objects")
    return check_end_to_end(read_uploads(spark, tables_dir), runs, output_objects)


def end_to_end_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the end-to-end check result for every current file."""
    return check_tables(spark, tables_dir).verdicts


def find_trigger_anomalies(
    uploads: DataFrame, deliveries: DataFrame, runs: DataFrame
) -> DataFrame:
    """Find CSV uploads without exactly one run, excluding retries, and report the likely cause."""
    uploads = uploads.where("format = 'csv'")
    notifications = deliveries.where("event_name = 'created'").selectExpr(
        "upload_id", "false AS is_run"
    )
    initial_runs = match_runs_to_uploads(runs.where("previous_run_id IS NULL"), uploads)
    counts = (
        notifications.unionByName(
            initial_runs.selectExpr("upload_id", "true AS is_run")
        )
        .groupBy("upload_id")
        .agg(
            expr("count_if(NOT is_run) AS n_deliveries"),
            expr("count_if(is_run) AS n_runs"),
        )
    )
    problem_expr = """CASE
        WHEN n_runs > 1 THEN 'repeated_run'
        WHEN n_deliveries = 0 THEN 'no_notification'
        ELSE 'no_run'
    END AS problem"""
    return (
        uploads.join(counts, "upload_id", "left")
        .fillna(0, ["n_deliveries", "n_runs"])
        .where("n_runs != 1")
        .selectExpr("upload_id", "object_key", "n_deliveries", "n_runs", problem_expr)
    )


def trigger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find CSV uploads that triggered no run or multiple runs."""
    deliveries = read_table(spark, tables_dir, "upload_events")
    runs = read_table(spark, tables_dir, "job_runs")
    return find_trigger_anomalies(read_uploads(spark, tables_dir), deliveries, runs)


def compute_latency_quantiles(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute upload-to-conversion latency quantiles per feed, in seconds (rank error <= 0.01%)."""
    arrivals = filter_csv_arrivals(deduplicate_events(deliveries))
    events = arrivals.select("event_id", "object_key", "event_time")
    latency_seconds = micros_between("event_time", "converted_at") / 1e6
    return (
        with_converted_at(events, runs.where("ended_at >= started_at"))
        .select(feed("object_key").alias("feed"), latency_seconds.alias("latency"))
        .groupBy("feed")
        .agg(
            expr("count(*) AS n_events"),
            expr("count(latency) AS n_converted"),
            expr(
                "percentile_approx(latency, array(0.5, 0.95, 0.99), 10000) AS quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def ingest_latency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate CSV ingestion latency per feed."""
    deliveries = read_table(spark, tables_dir, "upload_events")
    return compute_latency_quantiles(
        deliveries, read_table(spark, tables_dir, "job_runs")
    )
