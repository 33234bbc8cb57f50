-- uses: incident_labs
SELECT r_status, lab_status, case_status, count(*) AS n_rows FROM incident_labs GROUP BY ALL
