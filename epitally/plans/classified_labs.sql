-- uses: lab_fields
SELECT *,
    CASE
        WHEN org LIKE '%POS%' OR org = 'DETECTED' THEN 'Positive'
        WHEN regexp_matches(org, 'NEG|NOT DET|UNDETECTED|NONE DET') THEN 'Negative'
        WHEN regexp_matches(org, 'INCONCLUSIVE|INVALID|INDETERMINATE|PENDING') THEN 'Invalid or Pending'
        WHEN org IS NOT NULL THEN 'Unknown'
        WHEN res IN ('POS-SEE REPORT', 'POSITIVE', 'DETECTED') THEN 'Positive'
        WHEN res IN ('NEG-SEE REPORT', 'NEGATIVE') OR res LIKE '%NOT DETECTED%' THEN 'Negative'
        ELSE 'Unknown'
    END AS lab_status,
    serology = 'PCR' AND disease IS DISTINCT FROM 'Coronavirus Disease 2019 - Serology Result' AS is_pcr
FROM (
    SELECT *,
        regexp_replace(upper(resulted_organism), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS org,
        regexp_replace(upper(results), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS res,
        try_strptime(regexp_extract(specimen_received_date, '^\d{1,2}-\d{1,2}-\d{4}'), '%m-%d-%Y')::DATE
            AS collected,
        try_strptime(regexp_extract(result_date, '^\d{1,2}-\d{1,2}-\d{4}'), '%m-%d-%Y')::DATE AS resulted,
        CASE WHEN regexp_matches(resulted_test, 'IGG|IgG|IgM') THEN 'serology' ELSE 'PCR' END AS serology
    FROM lab_fields
)
