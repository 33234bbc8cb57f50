-- uses: clean_registry, clean_labs, clean_screening
WITH records AS (
    SELECT first_name, last_name, dob, coalesce(lab_collection_date, elr_lab_collect) AS collected,
        CASE
            WHEN r_status = 'Confirmed' THEN 'Positive'
            WHEN r_status IN ('Not A Case', 'Not a Case') THEN 'Negative'
            WHEN lab_status IN ('Positive', 'Negative') THEN lab_status
            WHEN disease = 'Coronavirus Disease 2019 - Non-positive ELR' THEN 'Negative'
            ELSE 'Unknown'
        END AS status
    FROM clean_registry LEFT JOIN clean_labs USING (incident_id)
    WHERE r_status IS DISTINCT FROM 'Out of State'
    UNION ALL
    SELECT first_name, last_name, dob, lab_collection_date, replace(case_status, 'Invalid', 'Unknown')
    FROM clean_screening
)
SELECT status AS final_stat, collected AS lab_collection_date
FROM records
WHERE first_name IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY first_name, last_name, coalesce(dob, DATE '1900-01-01')
    ORDER BY status <> 'Positive', status <> 'Negative', collected)
