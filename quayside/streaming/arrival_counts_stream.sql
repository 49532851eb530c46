-- The files, bytes and late notifications per feed and hour.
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
  if(contains(object_key, '/'), split_part(object_key, '/', 1), '') AS feed,
  date_trunc('hour', event_time) AS hour_start,
  count(*) AS n_files,
  CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS total_bytes,
  count(*) FILTER (received_at > event_time + INTERVAL 10 MINUTE) AS n_late
FROM events
WHERE event_name = 'created' AND object_key IS NOT NULL
GROUP BY feed, hour_start
