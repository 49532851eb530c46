-- The output objects whose inputs were all removed.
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
),
inputs AS (
  SELECT object_key, event_name = 'removed' AS withdrawn, event_time
  FROM events
  WHERE event_name IN ('created', 'removed') AND object_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, event_id DESC) = 1
  UNION ALL
  SELECT object_key, false, NULL FROM uploads
),
due AS (
  SELECT
    regexp_replace(split_part(object_key, '/', -1), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
      || '_processed/' AS output_dir,
    max(event_time) AS removed_at
  FROM inputs
  GROUP BY output_dir
  HAVING bool_and(withdrawn)
),
objects AS (
  SELECT *, split_part(object_key, '/', 1) || '/' AS output_dir
  FROM output_objects
  WHERE contains(object_key, '/')
)
SELECT object_key, output_dir, size_bytes, removed_at FROM objects JOIN due USING (output_dir)
