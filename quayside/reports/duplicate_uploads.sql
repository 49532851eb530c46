-- The uploads whose content an older upload has too.
WITH files AS (
  SELECT
    *,
    regexp_replace(split_part(object_key, '/', -1), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
      || '_processed/' AS output_dir
  FROM uploads
),
texts AS (
  SELECT upload_id, list(line_text ORDER BY line_no) AS lines FROM upload_lines GROUP BY upload_id
),
compared AS (
  SELECT
    upload_id,
    object_key,
    first_value(upload_id) OVER same_content AS original_upload_id,
    first_value(output_dir) OVER same_content = output_dir AS same_destination
  FROM files
  LEFT JOIN upload_blobs USING (upload_id)
  LEFT JOIN texts USING (upload_id)
  WHERE content IS NOT NULL OR lines IS NOT NULL
  WINDOW same_content AS (
    PARTITION BY content, if(content IS NULL, lines, NULL) ORDER BY uploaded_at, upload_id)
)
SELECT * FROM compared WHERE upload_id != original_upload_id
