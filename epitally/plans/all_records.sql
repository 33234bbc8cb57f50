-- uses: incident_lab_pairs, screening_only
SELECT first_name, last_name, coalesce(dob, DATE '1900-01-01') AS dob, feed, incident_id, screening_id, age, sex,
    ethnicity, race, address, zip, zipcode, lhj, performing_lab, lab_collection_date, lab_result_date, case_status
FROM (
    SELECT *, 'registry' AS feed FROM incident_lab_pairs
    UNION ALL BY NAME
    SELECT *, 'screening' AS feed FROM screening_only
)
WHERE first_name IS NOT NULL
