-- uses: address_review
-- levenshtein counts bytes, so each character is first replaced by a one-byte stand-in.
WITH unlisted AS (
    SELECT city, count(*) AS n_rows, count(*) FILTER (county_zip = 1) AS n_with_listed_zip
    FROM address_review
    WHERE county_city = 0 AND city IS NOT NULL
    GROUP BY city
), compared AS (
    SELECT u.city, c.city AS suggestion,
        array_to_string(list_sort(list_distinct(string_split(u.city || c.city, ''))), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS stand_ins,
        levenshtein(translate(u.city, letters, stand_ins), translate(c.city, letters, stand_ins))::INT AS distance
    FROM unlisted u JOIN area_cities c ON abs(length(u.city) - length(c.city)) <= 2
)
SELECT unlisted.*, suggestion, distance
FROM unlisted LEFT JOIN (FROM compared WHERE distance <= 2) USING (city)
QUALIFY 1 = row_number() OVER (PARTITION BY city ORDER BY distance, suggestion)
