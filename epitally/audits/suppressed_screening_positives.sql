-- uses: clean_screening, clean_registry, incident_labs
SELECT s.*, count(DISTINCT r.incident_id) AS n_incidents
FROM (
    SELECT first_name, last_name, dob, count(*) AS n_positive_tests, min(lab_collection_date) AS first_positive
    FROM clean_screening
    WHERE case_status = 'Positive'
    GROUP BY ALL
) s
JOIN clean_registry r
    ON r.first_name = s.first_name AND r.last_name IS NOT DISTINCT FROM s.last_name AND r.dob IS NOT DISTINCT FROM s.dob
ANTI JOIN (FROM incident_labs WHERE case_status = 'Positive') p
    ON p.first_name = s.first_name AND p.last_name IS NOT DISTINCT FROM s.last_name AND p.dob IS NOT DISTINCT FROM s.dob
GROUP BY ALL
