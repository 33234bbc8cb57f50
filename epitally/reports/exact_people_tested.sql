-- uses: incident_labs
WITH tested AS (
    SELECT lhj, date_trunc('month', lab_collection_date)::DATE AS month_start, (first_name, last_name, dob) AS person,
        min(month_start) OVER (PARTITION BY lhj, first_name, last_name, dob) AS first_month
    FROM incident_labs
    WHERE first_name IS NOT NULL AND lab_collection_date IS NOT NULL
)
SELECT lhj, month_start, count(*) AS n_records, count(DISTINCT person) AS people_in_month,
    (sum(count(DISTINCT person) FILTER (month_start = first_month))
        OVER (PARTITION BY lhj ORDER BY month_start))::BIGINT AS people_to_date
FROM tested
GROUP BY lhj, month_start
