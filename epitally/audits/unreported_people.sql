-- uses: all_records, person_status, line_list
SELECT p.first_name, p.last_name, p.dob, p.final_stat,
    CASE WHEN l.final_stat IS NULL THEN 'no_matching_record' ELSE 'no_date' END AS reason,
    count(*) AS n_records, min(r.lab_collection_date) AS earliest_any_date
FROM person_status p
JOIN all_records r ON r.first_name = p.first_name AND r.last_name IS NOT DISTINCT FROM p.last_name AND r.dob = p.dob
LEFT JOIN line_list l ON l.first_name = p.first_name AND l.last_name IS NOT DISTINCT FROM p.last_name AND l.dob = p.dob
WHERE l.lab_collection_date IS NULL
GROUP BY ALL
