-- What each load wrote, and whether it repeats the previous load of its file.
WITH loads AS (
  SELECT
    source_file,
    processed_at,
    processing_job,
    count(*) AS rows_written,
    list_sort(list(struct_pack(name, age, city, department))) AS bag
  FROM staff_loaded
  GROUP BY source_file, processed_at, processing_job
)
SELECT
  source_file,
  processed_at,
  processing_job,
  CAST(row_number() OVER history AS INTEGER) AS load_no,
  rows_written,
  lag(bag) OVER history IS NOT DISTINCT FROM bag AS repeats_previous
FROM loads
WINDOW history AS (PARTITION BY source_file ORDER BY processed_at, processing_job)
