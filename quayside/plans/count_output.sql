-- How many rows an archive of the current CSV files' records must hold.
WITH files AS (
  SELECT *
  FROM uploads
  WHERE object_key ILIKE '%.csv'
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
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
)
SELECT count(*) AS rows_written, count(*) AS rows_stored
FROM records JOIN files USING (upload_id)
