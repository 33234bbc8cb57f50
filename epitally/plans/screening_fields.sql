SELECT *,
    try_strptime(regexp_extract(replace(customer_birth_date, '/', '-'), '^\d{4}-\d{1,2}-\d{1,2}'), '%Y-%m-%d')::DATE
        AS born,
    try_strptime(regexp_extract(sample_collection_time, '^\d{4}-\d{1,2}-\d{1,2}'), '%Y-%m-%d')::DATE AS collected,
    try_strptime(regexp_extract(result_updated_time, '^\d{4}-\d{1,2}-\d{1,2}'), '%Y-%m-%d')::DATE AS resulted
FROM (
    SELECT nullif(nullif(trim(COLUMNS(* EXCLUDE (loaded_at)), e' \t'), ''), 'NA'), loaded_at FROM screening_raw
)
