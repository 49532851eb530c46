-- Input against output bytes by feed and format, over the folders that are up to date.
WITH files AS (
  SELECT
    *,
    regexp_replace(split_part(object_key, '/', -1), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
      || '_processed/' AS output_dir
  FROM uploads
  QUALIFY row_number() OVER (PARTITION BY output_dir ORDER BY uploaded_at DESC, upload_id DESC) = 1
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
  SELECT output_dir, sum(size_bytes) AS data_bytes, max(modified_at) AS written_at
  FROM objects
  WHERE is_data
  GROUP BY output_dir
)
SELECT
  if(contains(object_key, '/'), split_part(object_key, '/', 1), '') AS feed,
  CASE
    WHEN object_key ILIKE '%.csv' THEN 'csv'
    WHEN object_key ILIKE '%.parquet' THEN 'parquet'
    ELSE 'json'
  END AS format,
  count(*) AS n_files,
  CAST(sum(size_bytes) AS BIGINT) AS input_bytes,
  CAST(sum(data_bytes) AS BIGINT) AS output_bytes,
  sum(data_bytes) / sum(size_bytes) AS size_ratio
FROM files JOIN folders USING (output_dir)
WHERE size_bytes > 0 AND written_at >= uploaded_at
GROUP BY feed, format
