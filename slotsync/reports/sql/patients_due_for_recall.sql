-- uses: load_lookups
WITH last_visits AS (
    SELECT
        patient_id, start_date AS last_start, provider AS last_provider,
        (DATE '2024-12-16' - start_date::DATE)::INTEGER AS days_since
    FROM appt_target
    WHERE patient_id <> '' AND done > 0 AND start_date < TIMESTAMP '2024-12-16 06:00:00'
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY start_date DESC, appt_id DESC) = 1
), booked AS (
    SELECT patient_id FROM appt_target
    WHERE start_date >= TIMESTAMP '2024-12-16 06:00:00'
      AND coalesce(confirmation_status, '') NOT IN ('Deleted', 'Cancelled')
)
SELECT last_visits.*, lookup_value AS current_insurer
FROM last_visits
ANTI JOIN booked USING (patient_id)
LEFT JOIN load_lookups ON lookup = 'patient' AND lookup_key = @patient_number(patient_id)
WHERE days_since > 90
