-- uses: line_list
WITH stored_list AS (
    WITH registry_raw AS (FROM registry_raw WHERE loaded_at < TIMESTAMP '2021-02-01'),
        labs_raw AS (FROM labs_raw WHERE loaded_at < TIMESTAMP '2021-02-01'),
        screening_raw AS (FROM screening_raw WHERE loaded_at < TIMESTAMP '2021-02-01')
    FROM (${line_list})
)
SELECT coalesce(o.first_name, n.first_name) AS first_name, coalesce(o.last_name, n.last_name) AS last_name,
    coalesce(o.dob, n.dob) AS dob,
    CASE WHEN o.dob IS NULL THEN 'added' WHEN n.dob IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.final_stat AS old_final_stat, n.final_stat AS new_final_stat,
    o.lab_collection_date AS old_lab_collection_date, n.lab_collection_date AS new_lab_collection_date,
    o.lab_result_date AS old_lab_result_date, n.lab_result_date AS new_lab_result_date
FROM stored_list o
FULL JOIN line_list n
    ON o.first_name = n.first_name AND o.last_name IS NOT DISTINCT FROM n.last_name AND o.dob = n.dob
WHERE o.final_stat IS DISTINCT FROM n.final_stat
    OR o.lab_collection_date IS DISTINCT FROM n.lab_collection_date
    OR o.lab_result_date IS DISTINCT FROM n.lab_result_date
