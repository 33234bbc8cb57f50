-- uses: arrived_labs
SELECT performing_lab, elr_lab_collect, count(*) AS n_reports,
    count(*) FILTER (lab_status = 'Positive') AS n_positive,
    count(*) FILTER (lab_status = 'Negative') AS n_negative,
    count(*) FILTER (loaded_at::DATE - elr_lab_collect > 14) AS n_late
FROM arrived_labs
WHERE elr_lab_collect IS NOT NULL
GROUP BY ALL
