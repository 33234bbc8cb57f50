-- uses: linked_people
SELECT *,
    round_even(100 * positive_per_day / all_test_per_day, 0) / 100 AS pct_pos_per_day,
    (sum(negative_per_day) OVER to_date)::BIGINT AS negative_cum_sum,
    (sum(positive_per_day) OVER to_date)::BIGINT AS positive_cum_sum,
    (sum(unknown_per_day) OVER to_date)::BIGINT AS unknown_cum_sum,
    (sum(all_test_per_day) OVER to_date)::BIGINT AS all_test_cum_sum,
    round_even(100 * positive_cum_sum / all_test_cum_sum, 0) / 100 AS pct_pos_cum_sum
FROM (
    SELECT lab_collection_date,
        count(*) FILTER (final_stat = 'Negative') AS negative_per_day,
        count(*) FILTER (final_stat = 'Positive') AS positive_per_day,
        count(*) FILTER (final_stat = 'Unknown') AS unknown_per_day,
        count(*) AS all_test_per_day
    FROM linked_people
    WHERE lab_collection_date IS NOT NULL
    GROUP BY lab_collection_date
)
WINDOW to_date AS (ORDER BY lab_collection_date)
