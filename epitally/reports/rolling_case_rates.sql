-- uses: line_list
WITH people AS (
    SELECT CASE feed WHEN 'screening' THEN z.lhj ELSE l.lhj END AS lhj, lab_collection_date, final_stat
    FROM line_list l LEFT JOIN area_zips z USING (zipcode)
    WHERE lab_collection_date IS NOT NULL
), weeks AS (
    SELECT d.lhj, d.lab_collection_date, count(*) AS people_7d,
        count(*) FILTER (final_stat = 'Positive') AS positive_7d
    FROM (SELECT DISTINCT lhj, lab_collection_date FROM people) d
    JOIN people p
        ON p.lhj IS NOT DISTINCT FROM d.lhj AND d.lab_collection_date - p.lab_collection_date BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT weeks.*, positive_7d / people_7d AS positivity_7d,
    CASE WHEN residents > 0 THEN positive_7d * 100000 / residents END AS rate_7d
FROM weeks LEFT JOIN (SELECT lhj, sum(population) AS residents FROM area_zips GROUP BY lhj) USING (lhj)
