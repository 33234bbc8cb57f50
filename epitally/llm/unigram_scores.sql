-- uses: lower_case_words
-- DuckDB has no crc32, so the caller provides it. A space, which no word holds, stands for the end of a text.
WITH folds AS MATERIALIZED (
    SELECT *, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out FROM lower_case_words
), tokens AS (
    SELECT doc_id, doc, held_out, unnest(list_append(words, ' ')) AS token FROM folds
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS train_tokens,
    fsum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc, doc_id, held_out
