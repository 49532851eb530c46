-- The CSV files whose output is missing, unfinished or stale, and the rows that they hold.
WITH files AS (
  SELECT
    *,
    regexp_replace(split_part(object_key, '/', -1), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
      || '_processed/' AS output_dir
  FROM uploads
  WHERE object_key ILIKE '%.csv'
  QUALIFY row_number() OVER (PARTITION BY output_dir ORDER BY uploaded_at DESC, upload_id DESC) = 1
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
objects AS (
  SELECT
    *,
    split_part(object_key, '/', 1) || '/' AS output_dir,
    regexp_full_match(object_key, '[^/]*/[^/]*\.parquet') AS is_data
  FROM output_objects
  WHERE contains(object_key, '/')
),
folders AS (
  SELECT
    output_dir,
    bool_or(is_data) AS has_data,
    max(modified_at) FILTER (object_key = output_dir || '_SUCCESS') AS marked_at
  FROM objects
  GROUP BY output_dir
)
SELECT
  output_dir,
  upload_id,
  split_part(object_key, '/', -1) AS source_file,
  CASE
    WHEN has_data IS NOT TRUE THEN 'missing'
    WHEN marked_at IS NULL THEN 'unfinished'
    WHEN marked_at < uploaded_at THEN 'stale'
  END AS reason,
  (SELECT count(*) FROM records WHERE records.upload_id = files.upload_id) AS rows_written
FROM files LEFT JOIN folders USING (output_dir)
WHERE reason IS NOT NULL
