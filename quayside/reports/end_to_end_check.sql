-- The verdict on every current file: a run must succeed in ten minutes and leave output.
WITH files AS (
  SELECT
    *,
    regexp_replace(split_part(object_key, '/', -1), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
      || '_processed/' AS output_dir
  FROM uploads
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
objects AS (
  SELECT *, split_part(object_key, '/', 1) || '/' AS output_dir
  FROM output_objects
  WHERE contains(object_key, '/')
)
SELECT
  upload_id,
  object_key,
  run_id,
  state,
  CASE
    WHEN run_id IS NULL THEN 'not_completed'
    WHEN state != 'SUCCEEDED' THEN 'job_failed'
    WHEN output_dir NOT IN (SELECT output_dir FROM objects) THEN 'no_output'
    ELSE 'passed'
  END AS verdict
FROM files
LEFT JOIN job_runs
  ON input_path = object_key
  AND started_at >= uploaded_at
  AND ended_at <= uploaded_at + INTERVAL 10 MINUTE
  AND state IN ('SUCCEEDED', 'FAILED', 'ERROR', 'TIMEOUT')
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY ended_at, run_id) = 1
