"""Job run reports: daily metrics, concurrency and retry chains."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from quayside.functions.times import epoch_micros, micros_between
from quayside.operators.ordering import RunningAggregate, with_running
from quayside.operators.trees import find_roots
from quayside.sources.tables import read_table

# Run states that count as failures.
FAILED_STATES = ("FAILED", "ERROR", "TIMEOUT")

# Scheduler limits: max concurrent runs for the JSON job and for other jobs, and the run timeout.
RUN_LIMITS = {"persons": 1}
DEFAULT_RUN_LIMIT = 3
TIME_LIMIT_HOURS = 1


def compute_daily_metrics(runs: DataFrame) -> DataFrame:
    """Compute run counts, failures, durations and the most common error class by job and day."""
    is_failed = f"state IN {FAILED_STATES}"
    metrics_by_error = (
        runs.withColumn("elapsed", micros_between("started_at", "ended_at"))
        .selectExpr(
            "job_name",
            "state",
            "CAST(started_at AS DATE) AS run_date",
            f"IF({is_failed}, substring_index(error_message, ':', 1), NULL) AS error",
            "IF(elapsed >= 0, elapsed, NULL) AS micros",
        )
        .groupBy("job_name", "run_date", "error")
        .agg(
            expr("count(*) AS n_runs"),
            expr("count_if(state = 'SUCCEEDED') AS n_succeeded"),
            expr(f"count_if({is_failed}) AS n_failed"),
            expr("count(micros) AS n_timed"),
            expr("sum(CAST(micros AS DECIMAL(20, 0))) AS total_micros"),
            expr("max(micros) AS max_micros"),
        )
    )
    return metrics_by_error.groupBy("job_name", "run_date").agg(
        expr("sum(n_runs) AS n_runs"),
        expr("sum(n_succeeded) AS n_succeeded"),
        expr("sum(n_failed) AS n_failed"),
        expr(
            "try_divide(double(sum(total_micros)), sum(n_timed)) / 1e6 AS mean_seconds"
        ),
        expr("max(max_micros) / 1e6 AS max_seconds"),
        expr(
            "min_by(error, IF(error IS NULL, NULL, struct(-n_runs, error))) AS top_error"
        ),
    )


def job_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report daily run metrics for every job."""
    return compute_daily_metrics(read_table(spark, tables_dir, "job_runs"))


def compute_concurrency(
    runs: DataFrame, limits: Mapping[str, int] = RUN_LIMITS
) -> DataFrame:
    """Compute each job's time at each concurrency level, flagging levels at or above its limit.

    Uses a sweep line: a running sum over start and end events gives the level after each timestamp.
    The time at a level is the sum of its exit timestamps minus the sum of its entry timestamps,
    which avoids a self-join of the runs.
    """
    end_expr = f"coalesce(ended_at, started_at + INTERVAL {TIME_LIMIT_HOURS} HOUR)"
    deltas = (
        runs.withColumns(
            {"starts": epoch_micros("started_at"), "ends": epoch_micros(end_expr)}
        )
        .where("ends > starts")
        .selectExpr("job_name", "stack(2, starts, 1, ends, -1) AS (time, step)")
        .groupBy("job_name", "time")
        .agg(expr("sum(step) AS step"))
    )
    limit = coalesce(
        *(when(col("job_name") == job, max_runs) for job, max_runs in limits.items()),
        lit(DEFAULT_RUN_LIMIT),
    )
    return (
        with_running(
            deltas, ["job_name"], ["time"], level=RunningAggregate("sum", "step")
        )
        .selectExpr(
            "job_name",
            "stack(2, level - step, time, level, -time) AS (n_active, share)",
        )
        .where("n_active > 0")
        .groupBy("job_name", "n_active")
        .agg(expr("CAST(sum(CAST(share AS DECIMAL(20, 0))) AS BIGINT) AS micros"))
        .withColumn("at_limit", col("n_active") >= limit)
    )


def run_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how long each job ran at each concurrency level."""
    return compute_concurrency(read_table(spark, tables_dir, "job_runs"))


def summarize_retry_chains(runs: DataFrame) -> DataFrame:
    """Return one row per failed initial run, summarizing its direct and transitive retries.

    A retry link is only followed if the parent run started earlier, which rules out cycles.
    """
    previous_runs = runs.selectExpr(
        "run_id AS previous_run_id", "started_at AS previous_start"
    )
    retry_edges = (
        runs.join(previous_runs, "previous_run_id")
        .where("previous_start < started_at")
        .selectExpr("run_id AS node", "previous_run_id AS parent")
    )
    return (
        runs.join(find_roots(retry_edges), expr("run_id = node"), "left")
        .where(f"root IS NOT NULL OR state IN {FAILED_STATES}")
        .groupBy(expr("coalesce(root, run_id) AS first_run_id"))
        .agg(
            expr("bool_or(root IS NULL) AS first_failed"),
            expr("max(IF(root IS NULL, input_path, NULL)) AS input_path"),
            expr("count(*) AS n_runs"),
            expr("max_by(run_id, struct(started_at, run_id)) AS last_run_id"),
            expr("max_by(state, struct(started_at, run_id)) AS last_state"),
            expr("bool_or(state = 'SUCCEEDED') AS recovered"),
        )
        .where("first_failed")
        .drop("first_failed")
    )


def retry_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace the retries of every failed run to find inputs that still need a rerun."""
    return summarize_retry_chains(read_table(spark, tables_dir, "job_runs"))
