-- Whether each current file has output, and whether that is older than the file.
WITH files AS (
  SELECT
    *,
    regexp_replace(split_part(object_key, '/', -1), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
      || '_processed/' AS output_dir
  FROM uploads
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
objects AS (
  SELECT *, split_part(object_key, '/', 1) || '/' AS output_dir
  FROM output_objects
  WHERE contains(object_key, '/')
)
SELECT
  files.object_key,
  output_dir,
  count(modified_at) AS n_files,
  count(modified_at) > 0 AS has_output,
  max(modified_at) AS last_written_at,
  coalesce(uploaded_at > max(modified_at), false) AS stale
FROM files LEFT JOIN objects USING (output_dir)
GROUP BY files.object_key, output_dir, uploaded_at
