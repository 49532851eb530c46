-- The announced CSV files that no run converted within ten minutes.
WITH events AS (
  SELECT
    *,
    CASE
      WHEN regexp_full_match(encoded_key, '(?s)([^%]|%[0-9A-Fa-f]{2})*')
        THEN coalesce(try(url_decode(replace(encoded_key, '+', ' '))), encoded_key)
      ELSE encoded_key
    END AS object_key
  FROM upload_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT event_id, object_key, event_time, event_time + INTERVAL 10 MINUTE AS deadline
FROM events
WHERE event_name = 'created' AND object_key ILIKE '%.csv' AND NOT EXISTS (
  SELECT *
  FROM job_runs
  WHERE state = 'SUCCEEDED'
    AND input_path = object_key
    AND started_at >= event_time
    AND ended_at <= event_time + INTERVAL 10 MINUTE
)
