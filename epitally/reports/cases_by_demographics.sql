-- uses: line_list
WITH people AS (
    SELECT *, strftime(lab_collection_date, '%Y-%m') AS month,
        year(lab_collection_date) - year(dob)
            - (strftime(lab_collection_date, '%m%d') < strftime(dob, '%m%d'))::INT AS years
    FROM line_list
    WHERE lab_collection_date IS NOT NULL
), traits AS (
    SELECT month, final_stat, unnest(['age_band', 'sex', 'race', 'ethnicity']) AS dimension,
        unnest([
            CASE
                WHEN dob = DATE '1900-01-01' OR dob > lab_collection_date THEN NULL
                WHEN years < 18 THEN '0-17' WHEN years < 50 THEN '18-49' WHEN years < 65 THEN '50-64' ELSE '65+'
            END, sex, race, ethnicity]) AS trait
    FROM people
)
SELECT coalesce(month, 'all') AS period, dimension, coalesce(trait, 'Unknown') AS category, count(*) AS n_people,
    count(*) FILTER (final_stat = 'Positive') AS n_positive, n_positive / n_people AS positivity
FROM traits
GROUP BY ROLLUP (month), dimension, category
