-- uses: incident_labs, all_records
SELECT stage, case_status, count(*) AS n_people
FROM (
    SELECT 'incident_labs' AS stage, case_status, first_name, last_name, dob FROM incident_labs
    UNION
    SELECT 'all_records', case_status, first_name, last_name, dob FROM all_records
)
GROUP BY ALL
