SELECT incident_id,
    nullif(nullif(trim(COLUMNS(* EXCLUDE (incident_id, loaded_at)), e' \t'), ''), 'NA'),
    loaded_at
FROM labs_raw
