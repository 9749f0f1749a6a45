-- uses: extract_without_accents
SELECT
    fetch_seq,
    @plain_id(e.appt_id) AS appt_id,
    @plain_id(e.patient_id) AS patient_id,
    @plain_id(e.patient_case_id) AS patient_case_id,
    @read_time(e.created_date) AS created_date,
    @read_time(e.last_modified_date) AS last_modified_date,
    @read_time(e.start_date) AS start_date,
    @read_time(e.end_date) AS end_date
FROM extract_without_accents AS e
