-- What each upload's content looks like, against what its extension says.
WITH lines AS (
  SELECT
    upload_id,
    line_no,
    regexp_replace(line_text, if(line_no = 1, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS text
  FROM upload_lines
  WHERE trim(text, ' ') != ''
),
first_lines AS (
  SELECT upload_id, arg_min(text, line_no) AS text FROM lines GROUP BY upload_id
)
SELECT
  upload_id,
  CASE
    WHEN object_key ILIKE '%.csv' THEN 'csv'
    WHEN object_key ILIKE '%.parquet' THEN 'parquet'
    ELSE 'json'
  END AS format,
  CASE
    WHEN starts_with(hex(content), hex('PAR1')) THEN 'parquet'
    WHEN starts_with(hex(content), '1F8B') THEN 'gzip'
    WHEN content IS NOT NULL THEN 'binary'
    WHEN text IS NULL THEN 'empty'
    WHEN regexp_matches(text, '^[ \t]*[\[{]') THEN 'json'
    ELSE 'csv'
  END AS looks_like,
  looks_like NOT IN ('empty', format) AS mismatch
FROM uploads
LEFT JOIN upload_blobs USING (upload_id)
LEFT JOIN first_lines USING (upload_id)
