-- The CSV uploads that did not get exactly one run, retries aside.
WITH first_runs AS (
  SELECT upload_id
  FROM job_runs JOIN uploads ON object_key = input_path AND uploaded_at <= started_at
  WHERE previous_run_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
counted AS (
  SELECT
    upload_id,
    object_key,
    (
      SELECT count(*) FROM upload_events WHERE upload_id = u.upload_id AND event_name = 'created'
    ) AS n_deliveries,
    (SELECT count(*) FROM first_runs r WHERE r.upload_id = u.upload_id) AS n_runs
  FROM uploads u
  WHERE object_key ILIKE '%.csv'
)
SELECT
  *,
  CASE
    WHEN n_runs > 1 THEN 'repeated_run'
    WHEN n_deliveries = 0 THEN 'no_notification'
    ELSE 'no_run'
  END AS problem
FROM counted
WHERE n_runs != 1
