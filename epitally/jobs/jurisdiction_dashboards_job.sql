-- uses: clean_registry, incident_labs, flagged_screening
WITH residents AS (
    SELECT * FROM flagged_screening JOIN area_zips USING (zipcode) SEMI JOIN area_cities USING (city, lhj)
), records AS (
    SELECT *, 'registry' AS feed FROM incident_labs WHERE lhj IN (SELECT lhj FROM area_zips)
    UNION ALL BY NAME
    SELECT s.*, 'screening' AS feed
    FROM residents s
    ANTI JOIN clean_registry r
        ON r.lhj = s.lhj AND r.first_name = s.first_name
        AND r.last_name IS NOT DISTINCT FROM s.last_name AND r.dob IS NOT DISTINCT FROM s.dob
), people AS (
    SELECT lhj, case_status, lab_collection_date, lab_result_date - lab_collection_date AS days
    FROM records
    WHERE first_name IS NOT NULL AND case_status IN ('Positive', 'Negative', 'Unknown')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lhj, first_name, last_name, coalesce(dob, DATE '1900-01-01')
        ORDER BY case_status <> 'Positive', case_status <> 'Negative',
            lab_collection_date, feed, incident_id, screening_id, lab_result_date)
), counts AS (
    SELECT lhj, lab_collection_date,
        count(*) FILTER (case_status = 'Negative') AS negative_per_day,
        count(*) FILTER (case_status = 'Positive') AS positive_per_day,
        count(*) FILTER (case_status = 'Unknown') AS unknown_per_day,
        count(*) AS all_test_per_day
    FROM people
    WHERE lab_collection_date IS NOT NULL
    GROUP BY ALL
), turnaround AS (
    SELECT lhj, min(days)::INT AS min_tt_result, avg(days) AS mean_tt_result,
        median(days)::DOUBLE AS median_tt_result, max(days)::INT AS max_tt_result, count(*) AS n
    FROM people
    WHERE days >= 0
    GROUP BY lhj
)
SELECT * EXCLUDE (n), coalesce(n, 0) AS count,
    round_even(100 * positive_per_day / all_test_per_day, 0) / 100 AS pct_pos_per_day,
    (sum(negative_per_day) OVER to_date)::BIGINT AS negative_cum_sum,
    (sum(positive_per_day) OVER to_date)::BIGINT AS positive_cum_sum,
    (sum(unknown_per_day) OVER to_date)::BIGINT AS unknown_cum_sum,
    (sum(all_test_per_day) OVER to_date)::BIGINT AS all_test_cum_sum,
    round_even(100 * positive_cum_sum / all_test_cum_sum, 0) / 100 AS pct_pos_cum_sum
FROM counts LEFT JOIN turnaround USING (lhj)
WINDOW to_date AS (PARTITION BY lhj ORDER BY lab_collection_date)
