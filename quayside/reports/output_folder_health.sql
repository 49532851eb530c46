-- Whether each output folder is whole, and whether its files are too small.
WITH objects AS (
  SELECT
    *,
    split_part(object_key, '/', 1) || '/' AS output_dir,
    regexp_full_match(object_key, '[^/]*/[^/]*\.parquet') AS is_data
  FROM output_objects
  WHERE contains(object_key, '/')
)
SELECT
  output_dir AS folder,
  count(*) FILTER (is_data) AS n_data_files,
  CAST(sum(if(is_data, size_bytes, 0)) AS BIGINT) AS data_bytes,
  count(*) FILTER (starts_with(object_key, output_dir || '_temporary/')) AS n_leftovers,
  bool_or(object_key = output_dir || '_SUCCESS') AS has_marker,
  CASE
    WHEN n_data_files = 0 THEN 'no_data'
    WHEN bool_or(is_data AND size_bytes = 0) THEN 'damaged'
    WHEN n_leftovers > 0 OR (ends_with(output_dir, '_processed/') AND NOT has_marker)
      THEN 'unfinished'
    ELSE 'ok'
  END AS status,
  n_data_files > 10 AND data_bytes < n_data_files * 16777216 AS needs_compaction
FROM objects
GROUP BY output_dir
