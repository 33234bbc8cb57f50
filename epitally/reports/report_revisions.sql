-- uses: cases_by_date
WITH published AS (
    WITH registry_raw AS (FROM registry_raw WHERE loaded_at < TIMESTAMP '2021-01-01'),
        labs_raw AS (FROM labs_raw WHERE loaded_at < TIMESTAMP '2021-01-01'),
        screening_raw AS (FROM screening_raw WHERE loaded_at < TIMESTAMP '2021-01-01')
    FROM (${cases_by_date})
)
SELECT lab_collection_date,
    coalesce(o.positive_per_day, 0) AS old_positive,
    coalesce(n.positive_per_day, 0) AS new_positive,
    coalesce(n.negative_per_day, 0) - coalesce(o.negative_per_day, 0) AS negative_change,
    new_positive - old_positive AS positive_change,
    coalesce(n.unknown_per_day, 0) - coalesce(o.unknown_per_day, 0) AS unknown_change
FROM published o FULL JOIN cases_by_date n USING (lab_collection_date)
WHERE lab_collection_date < DATE '2021-01-01'
    AND (negative_change <> 0 OR positive_change <> 0 OR unknown_change <> 0)
