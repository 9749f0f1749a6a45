WITH sheet AS (
    SELECT
        @patient_number(patient_id) AS patient_number,
        count(*) AS listed,
        nullif(first(primary_insurer ORDER BY row_num DESC), '') AS current_insurer
    FROM patients GROUP BY ALL
)
SELECT
    patient_number,
    count(*) AS appointments,
    coalesce(listed, 0) AS sheet_rows,
    current_insurer,
    count(*) FILTER (
        patient_case_name NOT IN ('', 'Selfpay')
        AND lower(@trimmed(patient_case_name)) <> lower(@trimmed(current_insurer))
    ) AS other_payer_rows
FROM (SELECT @patient_number(patient_id) AS patient_number, patient_case_name FROM appt_target)
LEFT JOIN sheet USING (patient_number)
WHERE patient_number IS NOT NULL
GROUP BY patient_number, listed, current_insurer
HAVING sheet_rows <> 1 OR other_payer_rows > 0
