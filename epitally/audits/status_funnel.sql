-- uses: person_status, line_list
SELECT stage, final_stat, count(*) AS n_people
FROM (
    SELECT 'people' AS stage, final_stat FROM person_status
    UNION ALL SELECT 'line_list', final_stat FROM line_list
    UNION ALL SELECT CASE WHEN lab_collection_date IS NULL THEN 'undated' ELSE 'dated' END, final_stat FROM line_list
)
GROUP BY ALL
