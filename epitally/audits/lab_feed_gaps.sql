-- uses: lab_fields
SELECT performing_lab, lag(resumed) OVER (PARTITION BY performing_lab ORDER BY resumed) AS last_sent, resumed,
    (resumed - last_sent - 1)::INT AS silent_days, backlog_rows
FROM (
    SELECT performing_facility_id AS performing_lab, loaded_at::DATE AS resumed, count(*) AS backlog_rows
    FROM lab_fields
    WHERE performing_facility_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY silent_days >= 3
