-- uses: line_list, all_records
SELECT p.first_name, p.last_name, p.dob, p.lab_collection_date AS first_positive,
    max(n.lab_collection_date) AS last_negative, (first_positive - last_negative)::INT AS days_between,
    count(DISTINCT n.lab_collection_date) AS n_negative_days
FROM line_list p
LEFT JOIN (FROM all_records WHERE case_status = 'Negative') n
    ON n.first_name = p.first_name AND n.last_name IS NOT DISTINCT FROM p.last_name AND n.dob = p.dob
    AND n.lab_collection_date < p.lab_collection_date
WHERE p.final_stat = 'Positive' AND p.lab_collection_date IS NOT NULL
GROUP BY p.first_name, p.last_name, p.dob, p.lab_collection_date
