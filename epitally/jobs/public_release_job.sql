-- uses: line_list
WITH RECURSIVE cases AS (
    SELECT p.*, z.lhj AS zip_lhj,
        year(lab_collection_date) - year(dob)
            - (strftime(lab_collection_date, '%m%d') < strftime(dob, '%m%d'))::INT AS years
    FROM line_list p LEFT JOIN area_zips z USING (zipcode)
    WHERE final_stat = 'Positive' AND lab_collection_date IS NOT NULL
), attempts AS (
    SELECT [
        strftime(lab_collection_date, '%Y-%m'),
        coalesce(lhj, zip_lhj, 'Unknown'),
        CASE
            WHEN dob = DATE '1900-01-01' OR dob > lab_collection_date THEN 'Unknown'
            WHEN years < 18 THEN '0-17' WHEN years < 50 THEN '18-49' WHEN years < 65 THEN '50-64' ELSE '65+'
        END,
        coalesce(sex, 'Unknown'), coalesce(race, 'Unknown'), coalesce(ethnicity, 'Unknown')
    ] AS traits, count(*) AS n_cases
    FROM cases
    GROUP BY 1
    UNION ALL
    SELECT array_pop_back(traits), sum(n_cases)::BIGINT FROM attempts WHERE n_cases < 11 AND len(traits) > 0 GROUP BY 1
)
SELECT traits[1] AS case_month, traits[2] AS lhj, traits[3] AS age_band, traits[4] AS sex, traits[5] AS race,
    traits[6] AS ethnicity, n_cases
FROM attempts
WHERE n_cases >= 11
