WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id AS source, b.vec_id AS target
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT target, other FROM reached JOIN links ON source = vec_id WHERE other < target
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
