-- uses: clean_labs
WITH wordings AS (
    SELECT lab_status, resulted_org, results, count(*) AS n,
        unnest((SELECT list(DISTINCT rule_set) FROM lab_rules)) AS rule_set
    FROM clean_labs
    GROUP BY lab_status, resulted_org, results
), tried AS (
    SELECT *, CASE lab_field WHEN 'resulted_org' THEN resulted_org WHEN 'results' THEN results END AS tested
    FROM wordings JOIN lab_rules USING (rule_set)
), decided AS (
    SELECT rule_set, lab_status, n, arg_min(gives_status, rule_id) FILTER (
        CASE WHEN whole_value THEN tested = phrase ELSE contains(tested, phrase) END
        AND (resulted_org IS NULL OR NOT only_without_organism)) AS status
    FROM tried
    GROUP BY rule_set, lab_status, resulted_org, results, n
)
SELECT rule_set, lab_status, coalesce(status, 'Unknown') AS trial_status, sum(n)::BIGINT AS n_rows
FROM decided
GROUP BY ALL
