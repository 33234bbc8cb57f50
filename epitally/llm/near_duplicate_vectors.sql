WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, row_number() OVER () AS vec, label, embedding::DOUBLE[] AS parts FROM embeddings
), usable AS MATERIALIZED (
    FROM vectors
    WHERE len(list_filter(parts, lambda x: isfinite(x))) = len(parts) AND list_filter(parts, lambda x: x != 0) != []
), links AS MATERIALIZED (
    SELECT a.vec, b.vec AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.parts) = len(b.parts)
    WHERE a.vec != b.vec AND list_cosine_similarity(a.parts, b.parts) >= 0.93
), reached AS (
    SELECT vec, vec_id AS reached_id FROM vectors
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (vec)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec = vectors.vec) AS n_links, component_id,
    vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN (SELECT vec, min(reached_id) AS component_id FROM reached GROUP BY vec) USING (vec)
