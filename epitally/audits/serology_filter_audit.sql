-- uses: classified_labs
SELECT resulted_test, serology, count(*) AS n_rows,
    count(*) FILTER (disease = 'Coronavirus Disease 2019 - Serology Result') AS n_serology_disease,
    count(*) FILTER (is_pcr) AS n_kept,
    count(*) FILTER (is_pcr AND lab_status = 'Positive') AS n_kept_positive
FROM classified_labs
GROUP BY ALL
