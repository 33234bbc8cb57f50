-- Each pass shares out what the full sources leave, which may fill further ones.
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS MATERIALIZED (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes GROUP BY source
), passes AS (
    SELECT 0::DOUBLE AS per_weight
    UNION
    SELECT (
        SELECT (1.5 * sum(source_size) - sum(if(is_full, 2 * source_size, 0))) / sum(weight) FILTER (NOT is_full)
        FROM (SELECT *, weight * per_weight > 2 * source_size AS is_full FROM sources)
    )
    FROM passes
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM passes)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
