-- One request to run the CSV job per announced file.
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
SELECT
  event_id,
  'ingest' AS job_name,
  object_key AS input_path,
  regexp_replace(split_part(object_key, '/', -1), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
    || '_processed/' AS output_dir,
  received_at AS requested_at
FROM events
WHERE event_name = 'created' AND object_key ILIKE '%.csv'
