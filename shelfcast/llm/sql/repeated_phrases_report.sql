-- One row per word, with the 20-word window that starts there.
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        row_number() OVER (ORDER BY doc_id, coalesce(text, '')) AS number
    FROM documents
), phrases AS (
    SELECT *, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), judged AS (
    SELECT number, place, word, len(phrase) = 20
        AND row_number() OVER (PARTITION BY phrase ORDER BY number, place) > 1 AS is_repeat
    FROM phrases
), covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (PARTITION BY number ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (number)
GROUP BY number, doc_id
