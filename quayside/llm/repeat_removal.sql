-- A byte is removed if it lies in a string of 200 bytes that also starts anywhere else.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), places AS (
    SELECT doc_id, data, n_bytes, unnest(range(1, n_bytes + 1)) AS place FROM texts
), strings AS (
    SELECT doc_id, place, data[place:place + 199] AS string FROM places
), starts AS (
    SELECT doc_id,
           place,
           hex(string[1:1]) AS byte,
           octet_length(string) = 200 AND count(*) OVER (PARTITION BY string) > 1 AS repeats
    FROM strings
), covered AS (
    SELECT doc_id,
           place,
           byte,
           bool_or(repeats) OVER (along ROWS 199 PRECEDING) AS removed,
           bool_or(repeats) OVER (along ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS continues
    FROM starts
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND continues IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_bytes
