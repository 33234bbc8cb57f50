SELECT *,
    try_strptime(regexp_extract(dob, '^\d{1,2}/\d{1,2}/\d{4}'), '%m/%d/%Y')::DATE AS born,
    try_strptime(regexp_extract(dt_lab_collect, '^\d{1,2}/\d{1,2}/\d{4}'), '%m/%d/%Y')::DATE AS collected,
    try_strptime(regexp_extract(dt_lab_result, '^\d{1,2}/\d{1,2}/\d{4}'), '%m/%d/%Y')::DATE AS resulted,
    coalesce(dis_short IN ('NCOV2019', 'E-NCOV2019NP'), false) AS is_coronavirus
FROM (
    SELECT incident_id, person_id, loaded_at,
        nullif(nullif(trim(COLUMNS(* EXCLUDE (incident_id, person_id, loaded_at)), e' \t'), ''), 'NA')
    FROM registry_raw
)
