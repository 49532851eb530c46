-- How long each job spent at each number of active runs.
WITH spans AS (
  SELECT job_name, started_at, coalesce(ended_at, started_at + INTERVAL 1 HOUR) AS stopped_at
  FROM job_runs
  WHERE stopped_at > started_at
),
steps AS (
  SELECT job_name, epoch_us(started_at) AS instant, 1 AS step FROM spans
  UNION ALL
  SELECT job_name, epoch_us(stopped_at), -1 FROM spans
),
levels AS (
  SELECT
    job_name,
    CAST(sum(sum(step)) OVER history AS BIGINT) AS n_active,
    lead(instant) OVER history - instant AS lasted
  FROM steps
  GROUP BY job_name, instant
  WINDOW history AS (PARTITION BY job_name ORDER BY instant)
)
SELECT
  job_name,
  n_active,
  CAST(sum(lasted) AS BIGINT) AS micros,
  n_active >= if(job_name = 'persons', 1, 3) AS at_limit
FROM levels
WHERE n_active > 0
GROUP BY job_name, n_active
