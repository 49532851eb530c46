-- Each failed first run with all its retries, direct or not.
WITH RECURSIVE retries AS (
  SELECT later.run_id, later.previous_run_id
  FROM job_runs later JOIN job_runs earlier ON later.previous_run_id = earlier.run_id
  WHERE earlier.started_at < later.started_at
),
chains AS (
  SELECT run_id AS first_run_id, input_path, run_id
  FROM job_runs
  WHERE state IN ('FAILED', 'ERROR', 'TIMEOUT') AND run_id NOT IN (SELECT run_id FROM retries)
  UNION ALL
  SELECT first_run_id, input_path, retries.run_id
  FROM chains JOIN retries ON retries.previous_run_id = chains.run_id
)
SELECT
  first_run_id,
  chains.input_path,
  count(*) AS n_runs,
  last(run_id ORDER BY started_at, run_id) AS last_run_id,
  last(state ORDER BY started_at, run_id) AS last_state,
  bool_or(state = 'SUCCEEDED') AS recovered
FROM chains JOIN job_runs USING (run_id)
GROUP BY first_run_id, chains.input_path
