-- uses: clean_registry, clean_labs
SELECT incident_id,
    count(*) FILTER (lab_status = 'Positive') AS n_positive,
    count(*) FILTER (lab_status = 'Negative') AS n_negative,
    min(elr_lab_collect) FILTER (lab_status = 'Positive') AS first_positive,
    incident_id IN (SELECT incident_id FROM clean_registry WHERE r_status = 'Not A Case') AS overruled
FROM clean_labs
SEMI JOIN clean_registry USING (incident_id)
ANTI JOIN (FROM clean_registry WHERE r_status IN ('Confirmed', 'Out of State')) USING (incident_id)
GROUP BY incident_id
HAVING n_positive > 0
