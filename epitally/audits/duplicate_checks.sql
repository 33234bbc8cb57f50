-- uses: all_records, line_list
WITH dated AS (FROM line_list WHERE lab_collection_date IS NOT NULL)
SELECT 'all_records' AS stage, 'person' AS grouped_by, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_groups
FROM (SELECT count(*) AS n FROM all_records GROUP BY first_name, last_name, dob HAVING n > 1)
UNION ALL
SELECT 'all_records', 'person_and_status', coalesce(sum(n), 0)::BIGINT, count(*)
FROM (SELECT count(*) AS n FROM all_records GROUP BY first_name, last_name, dob, case_status HAVING n > 1)
UNION ALL
SELECT 'dated_line_list', 'person', coalesce(sum(n), 0)::BIGINT, count(*)
FROM (SELECT count(*) AS n FROM dated GROUP BY first_name, last_name, dob HAVING n > 1)
UNION ALL
SELECT 'dated_line_list', 'person_and_status', coalesce(sum(n), 0)::BIGINT, count(*)
FROM (SELECT count(*) AS n FROM dated GROUP BY first_name, last_name, dob, final_stat HAVING n > 1)
