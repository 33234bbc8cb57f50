-- uses: clean_labs
SELECT ordering_facility, len(days) AS n_reports,
    days[(50 * n_reports + 99) // 100] AS p50_days,
    days[(90 * n_reports + 99) // 100] AS p90_days,
    days[(99 * n_reports + 99) // 100] AS p99_days
FROM (
    SELECT ordering_facility, list_sort(list((elr_result_date - elr_lab_collect)::INT)) AS days
    FROM clean_labs
    WHERE elr_result_date >= elr_lab_collect
    GROUP BY ordering_facility
)
