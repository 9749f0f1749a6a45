-- uses: clean_text_fields, parse_ids_and_times, load_lookups
WITH named AS (
    SELECT
        fetch_seq,
        coalesce(patient_case_name, lookup_value) AS filled,
        CASE WHEN payer_scenario LIKE '%Self%' OR filled = '-' THEN 'Selfpay' ELSE filled END AS payer
    FROM clean_text_fields
    JOIN parse_ids_and_times USING (fetch_seq)
    LEFT JOIN load_lookups ON lookup = 'patient' AND lookup_key = @patient_number(patient_id)
)
SELECT fetch_seq, payer AS patient_case_name, lookup_value AS case_name_id
FROM named LEFT JOIN load_lookups ON lookup = 'insurer' AND lookup_key = payer
