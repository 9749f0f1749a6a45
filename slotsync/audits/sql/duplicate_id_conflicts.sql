-- uses: standardize_extract
SELECT
    appt_id,
    count(*) AS versions,
    max(fetch_seq) AS kept_fetch_seq,
    first(fetch_seq ORDER BY
        last_modified_date DESC NULLS LAST, start_date DESC NULLS LAST, fetch_seq DESC
    ) AS newest_fetch_seq,
    kept_fetch_seq <> newest_fetch_seq AS kept_is_stale,
    concat_ws(',',
        if(count(DISTINCT [confirmation_status]) > 1, 'confirmation_status', NULL),
        if(count(DISTINCT [created_date]) > 1, 'created_date', NULL),
        if(count(DISTINCT [last_modified_date]) > 1, 'last_modified_date', NULL),
        if(count(DISTINCT [location_name]) > 1, 'location_name', NULL),
        if(count(DISTINCT [patient_id]) > 1, 'patient_id', NULL),
        if(count(DISTINCT [patient_full_name]) > 1, 'patient_full_name', NULL),
        if(count(DISTINCT [patient_case_id]) > 1, 'patient_case_id', NULL),
        if(count(DISTINCT [patient_case_name]) > 1, 'patient_case_name', NULL),
        if(count(DISTINCT [payer_scenario]) > 1, 'payer_scenario', NULL),
        if(count(DISTINCT [start_date]) > 1, 'start_date', NULL),
        if(count(DISTINCT [end_date]) > 1, 'end_date', NULL),
        if(count(DISTINCT [appointment_reason]) > 1, 'appointment_reason', NULL),
        if(count(DISTINCT [provider]) > 1, 'provider', NULL)
    ) AS differing_fields
FROM standardize_extract GROUP BY appt_id HAVING versions > 1
