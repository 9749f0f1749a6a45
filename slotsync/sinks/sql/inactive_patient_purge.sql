WITH owned AS (
    SELECT 'target' AS origin, patient_id, start_date FROM appt_target
    UNION ALL SELECT 'staging', patient_id, start_date FROM appt_staging
    UNION ALL SELECT 'mirror', patient_id, @read_time(start_date) FROM appt_mirror
    UNION ALL SELECT 'sheet', patient_id, NULL FROM patients
)
SELECT
    @patient_number(patient_id) AS patient_number,
    max(start_date) AS last_start,
    count(*) FILTER (origin = 'target') AS target_rows,
    count(*) FILTER (origin = 'staging') AS staging_rows,
    count(*) FILTER (origin = 'mirror') AS mirror_rows,
    count(*) FILTER (origin = 'sheet') AS sheet_rows
FROM owned
GROUP BY patient_number
HAVING patient_number IS NOT NULL AND last_start < TIMESTAMP '2024-07-01'
