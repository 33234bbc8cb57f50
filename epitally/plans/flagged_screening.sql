-- uses: screening_fields
SELECT *,
    coalesce(city IN (SELECT city FROM area_cities), false)::INT AS county_city,
    coalesce(zipcode IN (SELECT zipcode FROM area_zips), false)::INT AS county_zip
FROM (
    SELECT participant_id AS screening_id, upper(customer_last_name) AS last_name,
        upper(customer_first_name) AS first_name, born AS dob, age, customer_address_line,
        customer_address_line2,
        regexp_replace(upper(customer_address_city), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS city,
        customer_address_state AS state, zipcode, resulted AS lab_result_date, collected AS lab_collection_date,
        CASE cov2_result WHEN 'NEGATIVE' THEN 'Negative' WHEN 'POSITIVE' THEN 'Positive' ELSE 'Invalid' END
            AS case_status
    FROM screening_fields
)
