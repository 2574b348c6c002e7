-- One row per byte, with the 100-byte string that starts there.
WITH texts AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes,
        row_number() OVER (ORDER BY doc_id, coalesce(text, '')) AS number
    FROM documents
), strings AS (
    SELECT number, place, bytes[place:place + 99] AS string
    FROM (SELECT *, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts)
), judged AS (
    SELECT number, place, hex(string[1:1]) AS byte, octet_length(string) = 100
        AND row_number() OVER (PARTITION BY string ORDER BY number, place) > 1 AS is_repeat
    FROM strings
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (along ROWS 99 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (along ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS continues
    FROM judged
    WINDOW along AS (PARTITION BY number ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_repeat AND continues IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (number)
GROUP BY number, doc_id
