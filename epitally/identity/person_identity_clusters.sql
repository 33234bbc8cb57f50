-- uses: clean_registry
WITH RECURSIVE links AS (
    SELECT a.incident_id AS here, b.incident_id AS there FROM clean_registry a JOIN clean_registry b USING (person_id)
    UNION
    SELECT a.incident_id, b.incident_id
    FROM clean_registry a JOIN clean_registry b USING (first_name, last_name, dob)
    WHERE dob <> DATE '1900-01-01'
), reach AS (
    SELECT incident_id, incident_id AS reached FROM clean_registry
    UNION
    SELECT incident_id, there FROM reach JOIN links ON reached = here
)
SELECT incident_id, min(reached) AS cluster_id, count(DISTINCT reached) AS n_incidents FROM reach GROUP BY incident_id
