-- uses: line_list
WITH cases AS (
    SELECT upper(address) AS street_address, left(zip, 5) AS zip5, lab_collection_date AS day
    FROM line_list
    WHERE final_stat = 'Positive' AND lab_collection_date IS NOT NULL AND zip IS NOT NULL
        AND regexp_matches(address, '^[0-9]')
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY street_address, zip5 ORDER BY day) AS gap FROM cases
), numbered AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY street_address, zip5 ORDER BY day) AS outbreak FROM gaps
)
SELECT street_address, zip5, min(day) AS first_case, max(day) AS last_case, count(*) AS n_people
FROM numbered
GROUP BY street_address, zip5, outbreak
HAVING n_people >= 2
