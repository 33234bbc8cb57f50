-- uses: registry_fields, classified_labs, screening_fields
WITH fields (feed, field_name) AS (
    VALUES ('registry', 'dob'), ('registry', 'dt_lab_collect'), ('registry', 'dt_lab_result'),
        ('labs', 'specimen_received_date'), ('labs', 'result_date'), ('screening', 'customer_birth_date'),
        ('screening', 'sample_collection_time'), ('screening', 'result_updated_time')
), seen (field_name, text, parsed, loaded_at) AS (
    SELECT 'dob', dob, born, loaded_at FROM registry_fields
    UNION ALL SELECT 'dt_lab_collect', dt_lab_collect, collected, loaded_at FROM registry_fields
    UNION ALL SELECT 'dt_lab_result', dt_lab_result, resulted, loaded_at FROM registry_fields
    UNION ALL SELECT 'specimen_received_date', specimen_received_date, collected, loaded_at FROM classified_labs
    UNION ALL SELECT 'result_date', result_date, resulted, loaded_at FROM classified_labs
    UNION ALL SELECT 'customer_birth_date', customer_birth_date, born, loaded_at FROM screening_fields
    UNION ALL SELECT 'sample_collection_time', sample_collection_time, collected, loaded_at FROM screening_fields
    UNION ALL SELECT 'result_updated_time', result_updated_time, resulted, loaded_at FROM screening_fields
)
SELECT feed, field_name, count(loaded_at) FILTER (text IS NULL) AS n_missing,
    count(text) FILTER (parsed IS NULL) AS n_unparsed, count(parsed) AS n_parsed,
    count(*) FILTER (parsed > loaded_at::DATE) AS n_future, min(parsed) AS earliest, max(parsed) AS latest
FROM fields LEFT JOIN seen USING (field_name)
GROUP BY ALL
