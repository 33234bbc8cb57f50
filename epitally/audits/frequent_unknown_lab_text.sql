-- uses: clean_labs
SELECT coalesce(resulted_org, results) AS wording, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS n_unknown
FROM clean_labs
WHERE lab_status = 'Unknown' AND wording IS NOT NULL
GROUP BY wording
QUALIFY 100 * est_rows >= n_unknown
