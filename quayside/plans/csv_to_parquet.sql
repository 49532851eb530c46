-- The rows that converting every CSV file leaves in the output folders, spelled out as text.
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
raw_cells AS (
  SELECT upload_id, line_no, is_header, unnest(parts) AS raw, unnest(range(len(parts))) AS ordinal
  FROM (
    SELECT
      upload_id,
      line_no,
      line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_header,
      regexp_extract_all(',' || text, '(?s),((?:"(?:[^"\\]|\\.?)*)?[^,]*)', 1) AS parts
    FROM lines JOIN files USING (upload_id)
  )
),
cells AS (
  SELECT
    *,
    nullif(
      if(
        regexp_full_match(raw, '(?s)"([^"\\]|\\.)*["\\]?'),
        regexp_replace(regexp_extract(raw, '(?s)^"(([^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g'),
        raw),
      '') AS cell
  FROM raw_cells
),
names AS (
  SELECT
    upload_id,
    ordinal,
    CASE
      WHEN cell IS NULL THEN '_c' || ordinal
      WHEN count(*) OVER (PARTITION BY upload_id, lower(cell)) > 1 THEN cell || ordinal
      ELSE cell
    END AS column_name
  FROM cells
  WHERE is_header
),
types AS (
  SELECT
    upload_id,
    ordinal,
    CASE
      WHEN bool_and(is_integer AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
      WHEN bool_and(is_integer AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
      WHEN bool_and(is_integer) THEN 'decimal'
      WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
      WHEN bool_and(has_date AND length(cell) = 10) THEN 'date'
      WHEN bool_and(has_date AND (length(cell) = 10 OR has_clock)) THEN 'timestamp'
      WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
    END AS fitting_type
  FROM (
    SELECT
      *,
      regexp_full_match(cell, '[+-]?0*\d{1,38}') AS is_integer,
      regexp_matches(cell, '^\d{4}-\d\d-\d\d') AND NOT starts_with(cell, '0000')
        AND try_cast(cell[:10] AS DATE) IS NOT NULL AS has_date,
      regexp_full_match(
        cell[11:], '[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
      ) AS has_clock
    FROM cells
    WHERE NOT is_header AND cell IS NOT NULL
  )
  GROUP BY upload_id, ordinal
),
fields AS (
  SELECT upload_id, ordinal, column_name, coalesce(fitting_type, 'string') AS data_type
  FROM names LEFT JOIN types USING (upload_id, ordinal)
),
kept_fields AS (
  SELECT *
  FROM fields
  WHERE lower(column_name) NOT IN ('processed_at', 'source_file', 'processing_job')
),
spelled AS (
  SELECT
    upload_id,
    line_no,
    ordinal,
    column_name || ':' || data_type AS field,
    CASE
      WHEN data_type IN ('int', 'bigint', 'decimal') THEN CAST(CAST(cell AS HUGEINT) AS VARCHAR)
      WHEN data_type = 'double' THEN printf('%.6f', CAST(cell AS DOUBLE))
      WHEN data_type = 'boolean' THEN lower(cell)
      WHEN data_type = 'timestamp' AND regexp_matches(cell, '[+-]\d\d:\d\d$')
        THEN CAST(epoch_us(CAST(cell AS TIMESTAMPTZ)) AS VARCHAR)
      WHEN data_type = 'timestamp' THEN CAST(epoch_us(CAST(cell AS TIMESTAMP)) AS VARCHAR)
      ELSE cell
    END AS stored
  FROM (SELECT upload_id, line_no FROM cells WHERE ordinal = 0 AND NOT is_header)
  LEFT JOIN kept_fields USING (upload_id)
  LEFT JOIN cells USING (upload_id, line_no, ordinal)
)
SELECT
  output_dir,
  string_agg(coalesce(field, ''), ',' ORDER BY ordinal) AS schema_text,
  string_agg(coalesce(stored, ''), '|' ORDER BY ordinal) AS record_text,
  TIMESTAMP '2025-01-01' AS processed_at,
  split_part(object_key, '/', -1) AS source_file,
  'ingest' AS processing_job
FROM spelled JOIN files USING (upload_id)
GROUP BY upload_id, line_no, output_dir, object_key
