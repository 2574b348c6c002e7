-- Every pair of usable vectors is compared, and the smallest ids spread along the links.
WITH RECURSIVE usable AS (
    SELECT vec_id, min(embedding)::DOUBLE[] AS embedding
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
    GROUP BY vec_id
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.embedding) = len(b.embedding)
        THEN list_cosine_similarity(a.embedding, b.embedding) >= 0.9 END
), reached(vec_id, root) AS (
    SELECT vec_id, vec_id FROM embeddings WHERE vec_id IS NOT NULL
    UNION
    SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other
)
SELECT vec_id, coalesce(any_value(degree), 0) AS n_links, min(root) AS component_id,
    vec_id = min(root) AS kept
FROM reached LEFT JOIN (SELECT vec_id, count(*) AS degree FROM links GROUP BY vec_id) USING (vec_id)
GROUP BY vec_id
