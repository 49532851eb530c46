-- Each upload's destination, and whether other keys share it.
WITH files AS (
  SELECT
    *,
    regexp_replace(split_part(object_key, '/', -1), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
      || '_processed/' AS output_dir
  FROM uploads
)
SELECT
  upload_id,
  'output/' || output_dir AS output_path,
  count(DISTINCT object_key) OVER (PARTITION BY output_dir) AS n_keys,
  count(DISTINCT object_key) OVER (PARTITION BY output_dir) > 1 AS collides,
  row_number() OVER (PARTITION BY output_dir ORDER BY uploaded_at DESC, upload_id DESC) = 1
    AS writes_last
FROM files
