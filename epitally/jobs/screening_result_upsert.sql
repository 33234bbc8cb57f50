-- uses: screening_fields
SELECT participant_id, sample_collection_time, cov2_result, resulted AS lab_result_date, loaded_at
FROM screening_fields
WHERE participant_id IS NOT NULL AND sample_collection_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY participant_id, sample_collection_time ORDER BY resulted DESC, loaded_at DESC, cov2_result DESC)
