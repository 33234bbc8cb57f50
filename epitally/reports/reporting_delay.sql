-- uses: arrived_labs
SELECT *,
    sum(n_reports) OVER (PARTITION BY week_start ORDER BY delay_days) / sum(n_reports) OVER (PARTITION BY week_start)
        AS share_arrived
FROM (
    SELECT elr_lab_collect - dayofweek(elr_lab_collect)::INT AS week_start,
        (loaded_at::DATE - elr_lab_collect)::INT AS delay_days,
        count(*) AS n_reports, count(*) FILTER (lab_status = 'Positive') AS n_positive
    FROM arrived_labs
    WHERE loaded_at::DATE >= elr_lab_collect
    GROUP BY ALL
)
