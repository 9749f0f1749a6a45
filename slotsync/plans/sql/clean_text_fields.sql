-- uses: extract_without_accents
SELECT
    fetch_seq,
    @clean_status(e.confirmation_status) AS confirmation_status,
    nullif(@trimmed(e.location_name), '') AS location_name,
    @title_case(e.patient_full_name) AS patient_full_name,
    @clean_name(e.patient_case_name) AS patient_case_name,
    @clean_name(e.payer_scenario) AS payer_scenario,
    @clean_name(e.appointment_reason) AS appointment_reason,
    @clean_name(e.provider) AS provider
FROM extract_without_accents AS e
