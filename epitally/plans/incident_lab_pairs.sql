-- uses: clean_registry, clean_labs
SELECT
    r.* REPLACE (
        coalesce(r.lab_collection_date, l.elr_lab_collect) AS lab_collection_date,
        coalesce(r.lab_result_date, l.elr_result_date) AS lab_result_date),
    l.lab_status, l.performing_lab,
    CASE
        WHEN r_status = 'Confirmed' THEN 'Positive'
        WHEN r_status = 'Not A Case' THEN 'Negative'
        WHEN lab_status IN ('Positive', 'Negative') OR r_status = 'Not a Case' OR disease IS NULL THEN lab_status
        WHEN disease = 'Coronavirus Disease 2019 - Non-positive ELR' THEN 'Negative'
        ELSE 'Unknown'
    END AS case_status
FROM clean_registry r
LEFT JOIN clean_labs l ON r.incident_id = l.incident_id
WHERE r_status <> 'Out of State'
