-- The rows of each source file's latest load.
SELECT *
FROM staff_loaded
QUALIFY processed_at = max(processed_at) OVER (PARTITION BY source_file)
