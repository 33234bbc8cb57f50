-- uses: clean_screening, clean_registry
SELECT s.*
FROM clean_screening s
ANTI JOIN clean_registry r
    ON s.first_name IS NOT DISTINCT FROM r.first_name
    AND s.last_name IS NOT DISTINCT FROM r.last_name
    AND s.dob IS NOT DISTINCT FROM r.dob
