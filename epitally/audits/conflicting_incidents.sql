-- uses: clean_registry
SELECT incident_id, count(*) AS n_rows,
    concat_ws(',',
        CASE WHEN count(DISTINCT [first_name]) > 1 THEN 'first_name' END,
        CASE WHEN count(DISTINCT [last_name]) > 1 THEN 'last_name' END,
        CASE WHEN count(DISTINCT [dob]) > 1 THEN 'dob' END,
        CASE WHEN count(DISTINCT [lhj]) > 1 THEN 'lhj' END,
        CASE WHEN count(DISTINCT [disease]) > 1 THEN 'disease' END,
        CASE WHEN count(DISTINCT [r_status]) > 1 THEN 'r_status' END,
        CASE WHEN count(DISTINCT [lab_collection_date]) > 1 THEN 'lab_collection_date' END,
        CASE WHEN count(DISTINCT [lab_result_date]) > 1 THEN 'lab_result_date' END) AS differs_in
FROM clean_registry
GROUP BY incident_id
HAVING differs_in <> ''
