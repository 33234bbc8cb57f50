WITH states AS (
    SELECT DISTINCT change_id, incident_id, changed_at, change_kind = 'delete' AS deleted,
        CASE WHEN NOT deleted THEN nullif(nullif(trim(r_status, e' \t'), ''), 'NA') END AS status
    FROM registry_changes
), marked AS (
    SELECT *, (deleted, status) IS DISTINCT FROM lag((deleted, status)) OVER in_order AS starts_run
    FROM states
    WINDOW in_order AS (PARTITION BY incident_id ORDER BY changed_at, change_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY incident_id ORDER BY changed_at, change_id) AS run
    FROM marked
)
SELECT min(change_id) FILTER (starts_run) AS first_change_id, incident_id, status AS r_status,
    min(changed_at) AS valid_from, lead(min(changed_at)) OVER (PARTITION BY incident_id ORDER BY run) AS valid_to,
    count(*) AS n_changes
FROM numbered
GROUP BY incident_id, run, deleted, status
QUALIFY NOT deleted
