-- uses: line_list
SELECT *, CASE WHEN rate IS NOT NULL THEN rank() OVER (PARTITION BY lhj ORDER BY rate DESC) END::INT AS rate_rank
FROM (
    SELECT z.zipcode, z.lhj, count(final_stat) AS n_people, count(*) FILTER (final_stat = 'Positive') AS n_positive,
        CASE WHEN population > 0 THEN n_positive * 100000 / population END AS rate
    FROM area_zips z
    LEFT JOIN (FROM line_list WHERE lab_collection_date IS NOT NULL) l
        ON z.zipcode = left(CASE feed WHEN 'screening' THEN l.zipcode ELSE l.zip END, 5)
    GROUP BY z.zipcode, z.lhj, population
)
