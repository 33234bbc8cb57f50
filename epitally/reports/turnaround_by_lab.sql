-- uses: clean_labs
SELECT performing_lab, date_trunc('month', elr_lab_collect)::DATE AS month_start, count(*) AS n_reports,
    min(days)::INT AS min_days, avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days, max(days)::INT AS max_days, avg((days <= 2)::INT) AS share_within_2_days
FROM (SELECT *, elr_result_date - elr_lab_collect AS days FROM clean_labs)
WHERE days >= 0
GROUP BY ALL
