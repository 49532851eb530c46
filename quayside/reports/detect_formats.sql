-- The reader that each upload gets, going by its extension.
SELECT
  upload_id,
  split_part(object_key, '/', -1) AS source_file,
  CASE
    WHEN object_key ILIKE '%.csv' THEN 'csv'
    WHEN object_key ILIKE '%.parquet' THEN 'parquet'
    ELSE 'json'
  END AS format
FROM uploads
