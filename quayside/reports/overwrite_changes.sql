-- The records that each overwrite keeps, adds and loses.
WITH files AS (
  SELECT
    *,
    regexp_replace(split_part(object_key, '/', -1), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
      || '_processed/' AS output_dir
  FROM uploads
  WHERE object_key ILIKE '%.csv'
),
lines AS (
  SELECT
    upload_id,
    line_no,
    regexp_replace(line_text, if(line_no = 1, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS text
  FROM upload_lines
  WHERE trim(text, ' ') != ''
),
records AS (
  SELECT * FROM lines QUALIFY line_no > min(line_no) OVER (PARTITION BY upload_id)
),
bags AS (
  SELECT upload_id, text, count(*) AS n FROM records GROUP BY upload_id, text
),
overwrites AS (
  SELECT
    upload_id,
    output_dir,
    lag(upload_id) OVER history AS previous_upload_id,
    lag(object_key) OVER history = object_key AS same_key
  FROM files
  WINDOW history AS (PARTITION BY output_dir ORDER BY uploaded_at, upload_id)
  QUALIFY previous_upload_id IS NOT NULL
),
kept AS (
  SELECT o.*, CAST(sum(least(coalesce(older.n, 0), coalesce(newer.n, 0))) AS BIGINT) AS n_kept
  FROM overwrites o
  LEFT JOIN bags newer ON newer.upload_id = o.upload_id
  LEFT JOIN bags older ON older.upload_id = o.previous_upload_id AND older.text = newer.text
  GROUP BY ALL
)
SELECT
  *,
  (SELECT count(*) FROM records r WHERE r.upload_id = kept.upload_id) - n_kept AS n_added,
  (SELECT count(*) FROM records r WHERE r.upload_id = previous_upload_id) - n_kept AS n_lost
FROM kept
