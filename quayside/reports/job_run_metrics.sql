-- Runs, failures, run time and the most common class of error, by job and day.
WITH runs AS (
  SELECT
    *,
    CAST(started_at AS DATE) AS run_date,
    state IN ('FAILED', 'ERROR', 'TIMEOUT') AS failed,
    if(ended_at >= started_at, epoch_us(ended_at) - epoch_us(started_at), NULL) AS micros
  FROM job_runs
),
errors AS (
  SELECT job_name, run_date, split_part(error_message, ':', 1) AS top_error
  FROM runs
  WHERE failed AND error_message IS NOT NULL
  GROUP BY job_name, run_date, top_error
  QUALIFY row_number() OVER (PARTITION BY job_name, run_date ORDER BY count(*) DESC, top_error) = 1
)
SELECT
  job_name,
  run_date,
  count(*) AS n_runs,
  count(*) FILTER (state = 'SUCCEEDED') AS n_succeeded,
  count(*) FILTER (failed) AS n_failed,
  CAST(sum(micros) AS DOUBLE) / count(micros) / 1e6 AS mean_seconds,
  max(micros) / 1e6 AS max_seconds,
  top_error
FROM runs LEFT JOIN errors USING (job_name, run_date)
GROUP BY job_name, run_date, top_error
