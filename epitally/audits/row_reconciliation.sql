-- uses: registry_fields, classified_labs, flagged_screening, clean_registry
WITH registry_fates AS (
    SELECT incident_id, CASE
        WHEN NOT is_coronavirus THEN 'other_disease'
        WHEN r_status IS NULL THEN 'no_status'
        WHEN r_status = 'Out of State' THEN 'out_of_state'
        WHEN first_name IS NULL THEN 'no_first_name'
        ELSE 'used' END AS fate
    FROM registry_fields
)
SELECT feed, fate, count(*) AS n_rows
FROM (
    SELECT 'registry' AS feed, fate FROM registry_fates
    UNION ALL
    SELECT 'labs', CASE
        WHEN NOT is_pcr THEN 'serology'
        WHEN incident_id IN (SELECT incident_id FROM registry_fates WHERE fate = 'used') THEN 'used'
        ELSE 'no_incident' END
    FROM classified_labs
    UNION ALL
    SELECT 'screening', CASE
        WHEN county_city + county_zip < 2 THEN 'address_review'
        WHEN EXISTS (
            FROM clean_registry r
            WHERE r.first_name IS NOT DISTINCT FROM s.first_name AND r.last_name IS NOT DISTINCT FROM s.last_name
                AND r.dob IS NOT DISTINCT FROM s.dob
        ) THEN 'in_registry'
        WHEN first_name IS NULL THEN 'no_first_name'
        ELSE 'used' END
    FROM flagged_screening s
)
GROUP BY ALL
