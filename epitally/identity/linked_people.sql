-- uses: all_records, person_identity_clusters
SELECT case_status AS final_stat, lab_collection_date
FROM all_records LEFT JOIN person_identity_clusters USING (incident_id)
WHERE case_status IN ('Positive', 'Negative', 'Unknown')
QUALIFY 1 = row_number() OVER (
    PARTITION BY cluster_id, CASE feed WHEN 'screening' THEN (first_name, last_name, dob) END
    ORDER BY case_status <> 'Positive', case_status <> 'Negative', lab_collection_date)
