WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS doc,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(text, '[#*$%&|<>]') AS symbols,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS spelt
    FROM placed WINDOW text AS (PARTITION BY doc ORDER BY place)
), repeated AS (
    SELECT doc, unnest([place, place + 1, place + 2]) AS place
    FROM windows WHERE spelt IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, spelt) > 1
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(symbols) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc, count(DISTINCT place) AS covered FROM repeated GROUP BY doc) USING (doc)
