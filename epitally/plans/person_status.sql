-- uses: all_records
SELECT first_name, last_name, dob,
    count(*) FILTER (case_status = 'Positive') AS n_positive,
    count(*) FILTER (case_status = 'Negative') AS n_negative,
    count(*) FILTER (case_status = 'Unknown') AS n_unknown,
    count(*) - n_positive - n_negative - n_unknown AS n_other,
    CASE WHEN n_positive > 0 THEN 'Positive' WHEN n_negative > 0 THEN 'Negative' ELSE 'Unknown' END AS final_stat
FROM all_records
GROUP BY first_name, last_name, dob
