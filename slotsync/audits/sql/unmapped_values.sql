-- uses: clean_text_fields, payer_assignment, load_lookups
WITH used AS (
    SELECT 'done' AS lookup, confirmation_status AS lookup_key FROM clean_text_fields
    UNION ALL SELECT 'service', appointment_reason FROM clean_text_fields
    UNION ALL SELECT 'insurer', patient_case_name FROM payer_assignment
), missing AS (
    SELECT lookup, lookup_key AS unmapped_value, count(*) AS row_count
    FROM used ANTI JOIN load_lookups USING (lookup, lookup_key)
    WHERE lookup_key IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, min(lookup_key) AS near_key
FROM missing AS m
LEFT JOIN load_lookups AS k
    ON k.lookup = m.lookup AND lower(@trimmed(lookup_key)) = lower(@trimmed(unmapped_value))
GROUP BY ALL
