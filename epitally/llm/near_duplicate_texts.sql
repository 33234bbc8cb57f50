-- uses: lower_case_words
WITH RECURSIVE sets AS (
    SELECT doc_id, doc, list_distinct(list_transform(
        range(if(words = [], 0, greatest(len(words) - 4, 1))), lambda n: array_to_string(words[n + 1:n + 5], ' ')
    )) AS shingles
    FROM lower_case_words
), held AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc, doc_id AS reached_id FROM sets
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (doc)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc, min(reached_id) AS component_id FROM reached GROUP BY doc) USING (doc)
