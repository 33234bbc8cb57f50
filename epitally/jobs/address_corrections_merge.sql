-- uses: flagged_screening
WITH latest AS (
    SELECT participant_id AS screening_id, fixed_city, fixed_zipcode,
        regexp_replace(upper(nullif(nullif(trim(fixed_city, e' \t'), ''), 'NA')),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS new_city,
        nullif(nullif(trim(fixed_zipcode, e' \t'), ''), 'NA') AS new_zipcode
    FROM address_reviews
    QUALIFY 1 = row_number() OVER (PARTITION BY participant_id ORDER BY reviewed_at DESC, review_id DESC)
)
SELECT *,
    coalesce(city IN (SELECT city FROM area_cities) AND zipcode IN (SELECT zipcode FROM area_zips), false)
        AS resident_after
FROM (
    SELECT screening_id, lab_collection_date, case_status,
        CASE WHEN fixed_city IS NULL THEN city ELSE new_city END AS city,
        CASE WHEN fixed_zipcode IS NULL THEN zipcode ELSE new_zipcode END AS zipcode,
        county_city + county_zip = 2 AS resident_before
    FROM flagged_screening LEFT JOIN latest USING (screening_id)
)
