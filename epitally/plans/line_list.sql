-- uses: all_records, person_status
SELECT r.* EXCLUDE (case_status), p.final_stat
FROM all_records r
JOIN person_status p
    ON r.first_name = p.first_name AND r.last_name IS NOT DISTINCT FROM p.last_name AND r.dob = p.dob
WHERE r.case_status = p.final_stat
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.first_name, r.last_name, r.dob
    ORDER BY lab_collection_date, feed, incident_id, screening_id, lab_result_date,
        address, age, ethnicity, lhj, performing_lab, race, sex, zip, zipcode)
