-- uses: clean_labs
SELECT lab_status, resulted_org, results, count(*) AS n_rows FROM clean_labs GROUP BY ALL
