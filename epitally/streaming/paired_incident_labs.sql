-- uses: incident_labs
SELECT * EXCLUDE (person_id, lhj, disease) FROM incident_labs WHERE lab_status IS NOT NULL
