-- uses: clean_registry, clean_labs
SELECT incident_id, min(elr_lab_collect) AS earliest_report,
    min(elr_lab_collect) FILTER (lab_status = 'Positive') AS first_positive,
    (first_positive - earliest_report)::INT AS days_early
FROM clean_registry JOIN clean_labs USING (incident_id)
WHERE r_status = 'Confirmed' AND lab_collection_date IS NULL
GROUP BY incident_id
HAVING days_early > 0
