-- uses: standardize_extract, payer_assignment
SELECT
    s.* EXCLUDE fetch_seq REPLACE (
        if(confirmation_status = 'Deleted', 0, done) AS done,
        if(confirmation_status = 'Deleted', 0, time_hours) AS time_hours,
        p.patient_case_name AS patient_case_name
    ),
    p.case_name_id,
    coalesce(last_modified_date BETWEEN TIMESTAMP '2024-12-06' AND TIMESTAMP '2024-12-17', false)
        AS in_target
FROM standardize_extract AS s JOIN payer_assignment AS p ON p.fetch_seq = s.fetch_seq
QUALIFY s.fetch_seq = max(s.fetch_seq) OVER (PARTITION BY appt_id)
