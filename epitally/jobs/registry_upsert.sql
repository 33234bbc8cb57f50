WITH deciding AS (
    FROM registry_changes
    QUALIFY 1 = row_number() OVER (PARTITION BY incident_id ORDER BY changed_at DESC, change_id DESC)
)
SELECT * EXCLUDE (loaded_at), NULL::BIGINT AS last_change_id FROM registry_raw ANTI JOIN deciding USING (incident_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_kind, changed_at, loaded_at), change_id AS last_change_id
FROM deciding
WHERE change_kind <> 'delete'
