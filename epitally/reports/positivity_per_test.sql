-- uses: clean_labs, clean_screening
SELECT feed, test_date,
    count(*) FILTER (status = 'Positive') AS n_positive,
    count(*) FILTER (status = 'Negative') AS n_negative,
    count(*) - n_positive - n_negative AS n_other,
    n_positive / nullif(n_positive + n_negative, 0) AS positivity
FROM (
    SELECT 'labs' AS feed, elr_lab_collect AS test_date, lab_status AS status FROM (SELECT DISTINCT * FROM clean_labs)
    UNION ALL
    SELECT 'screening', lab_collection_date, case_status FROM (SELECT DISTINCT * FROM clean_screening)
)
WHERE test_date IS NOT NULL
GROUP BY feed, test_date
