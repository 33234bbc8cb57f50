-- uses: clean_registry, clean_labs
SELECT incident_id,
    CASE
        WHEN incident_id IS NULL THEN 'no_id'
        WHEN incident_id IN (SELECT incident_id FROM registry_raw) THEN 'other_disease'
        ELSE 'not_in_registry'
    END AS reason,
    count(*) AS n_labs, count(*) FILTER (lab_status = 'Positive') AS n_positive,
    min(elr_lab_collect) AS first_received, max(elr_lab_collect) AS last_received
FROM clean_labs ANTI JOIN clean_registry USING (incident_id)
GROUP BY incident_id
