-- uses: incident_lab_pairs
SELECT incident_id, person_id, first_name, last_name, dob, lhj, disease, r_status, lab_status, performing_lab,
    lab_collection_date, lab_result_date, case_status
FROM incident_lab_pairs
