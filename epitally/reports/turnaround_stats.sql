-- uses: line_list
SELECT min(days)::INT AS min_tt_result, avg(days) AS mean_tt_result, median(days)::DOUBLE AS median_tt_result,
    max(days)::INT AS max_tt_result, count(*) AS count
FROM (SELECT lab_result_date - lab_collection_date AS days FROM line_list)
WHERE days >= 0
