-- uses: classified_labs
SELECT incident_id, dt_create, collected AS elr_lab_collect, resulted AS elr_result_date, res AS results,
    org AS resulted_org, lab_status, performing_facility_id AS performing_lab, serology,
    provider_name AS referring_physician, facility_name AS ordering_facility, loaded_at
FROM classified_labs
WHERE is_pcr
