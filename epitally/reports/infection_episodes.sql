-- uses: all_records
WITH RECURSIVE days AS (
    SELECT *, dense_rank() OVER (ORDER BY first_name, last_name, dob) AS person,
        row_number() OVER (PARTITION BY first_name, last_name, dob ORDER BY day) AS place
    FROM (
        SELECT DISTINCT first_name, last_name, dob, lab_collection_date AS day
        FROM all_records
        WHERE case_status = 'Positive' AND lab_collection_date IS NOT NULL
    )
), walk AS (
    SELECT *, 1 AS episode_no, day AS episode_start FROM days WHERE place = 1
    UNION ALL
    SELECT d.*, episode_no + (d.day - episode_start > 90)::INT,
        CASE WHEN d.day - episode_start > 90 THEN d.day ELSE episode_start END
    FROM walk w JOIN days d ON d.person = w.person AND d.place = w.place + 1
)
SELECT first_name, last_name, dob, episode_no, episode_start, max(day) AS last_positive, count(*) AS n_positive_days
FROM walk
GROUP BY ALL
