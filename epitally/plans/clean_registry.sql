-- uses: registry_fields
SELECT incident_id, person_id, disease, dt_episode, dt_create, dt_received,
    upper(last_name) AS last_name, upper(first_name) AS first_name, born AS dob, age, sex, ethnicity, race,
    address, apt_no, city, state, zip, cnty_of_resid, lhj, investigator, r_status, dt_onset,
    collected AS lab_collection_date, dt_lab_result, resulted AS lab_result_date, laboratory
FROM registry_fields
WHERE is_coronavirus
