WITH catalog AS (
    SELECT coalesce(COLUMNS(* EXCLUDE row_num), ''), min(row_num) AS row_num
    FROM master_catalog GROUP BY ALL
), entries AS (
    SELECT 'service' AS lookup, reason AS lookup_key, service AS value, row_num FROM catalog
    UNION ALL
    SELECT 'done', status, coalesce(@read_integer(active), 0)::VARCHAR, row_num FROM catalog
    UNION ALL
    SELECT 'done', status, '1', 0 FROM (VALUES ('Check-Out'), ('Check-out')) AS built_in(status)
    WHERE status NOT IN (SELECT status FROM catalog)
    UNION ALL
    SELECT 'insurer', case_name, @plain_id(insurance_id), row_num FROM insurers
    UNION ALL
    SELECT 'patient', @patient_number(patient_id), primary_insurer, row_num FROM patients
)
SELECT lookup, lookup_key, nullif(value, '') AS lookup_value
FROM entries
WHERE lookup_key <> ''
QUALIFY row_num = max(row_num) OVER (PARTITION BY lookup, lookup_key)
