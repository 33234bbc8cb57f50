-- uses: screening_only, clean_registry
-- levenshtein counts bytes, so each character is first replaced by a one-byte stand-in.
WITH s AS (
    SELECT DISTINCT first_name, last_name, dob FROM screening_only WHERE dob <> DATE '1900-01-01'
), r (registry_first_name, registry_last_name, registry_dob) AS (
    SELECT DISTINCT first_name, last_name, dob FROM clean_registry WHERE dob <> DATE '1900-01-01'
), pairs AS (
    SELECT *, 'first_name' AS differs_in, first_name AS mine, registry_first_name AS theirs
    FROM s JOIN r ON last_name = registry_last_name AND dob = registry_dob
    UNION ALL
    SELECT *, 'last_name', last_name, registry_last_name
    FROM s JOIN r ON first_name = registry_first_name AND dob = registry_dob
    UNION ALL
    SELECT *, 'dob', strftime(dob, '%Y%m%d'), strftime(registry_dob, '%Y%m%d')
    FROM s JOIN r ON first_name = registry_first_name AND last_name = registry_last_name
), compared AS (
    SELECT *, array_to_string(list_sort(list_distinct(string_split(mine || theirs, ''))), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS stand_ins,
        levenshtein(translate(mine, letters, stand_ins), translate(theirs, letters, stand_ins))::INT AS distance
    FROM pairs
)
SELECT * EXCLUDE (mine, theirs, letters, stand_ins) FROM compared WHERE distance IN (1, 2)
