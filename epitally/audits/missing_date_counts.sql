-- uses: line_list
SELECT final_stat, count(*) AS n_people FROM line_list WHERE lab_collection_date IS NULL GROUP BY final_stat
