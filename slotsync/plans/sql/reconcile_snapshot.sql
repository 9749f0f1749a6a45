-- uses: standardize_extract, mirror_typed_read, current_mirror_records, load_lookups
WITH fresh AS (
    SELECT * EXCLUDE fetch_seq FROM standardize_extract
    QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY appt_id)
), gone AS (
    SELECT appt_id FROM mirror_typed_read
    WHERE appt_id IS NOT NULL AND start_date BETWEEN TIMESTAMP '2024-11-16' AND TIMESTAMP '2025-02-16'
    EXCEPT SELECT appt_id FROM fresh
), sides AS (
    SELECT 1 AS precedence, * FROM current_mirror_records
    WHERE appt_id IN (SELECT appt_id FROM fresh UNION ALL SELECT appt_id FROM gone)
    UNION ALL BY NAME
    SELECT 2 AS precedence, * FROM fresh
), combined AS (
    -- arg_max passes over nulls, so a gap in the fresh row takes the old value.
    SELECT appt_id, arg_max(COLUMNS(* EXCLUDE (appt_id, precedence)), precedence)
    FROM sides GROUP BY appt_id
), decided AS (
    SELECT
        c.*,
        appt_id IN (SELECT appt_id FROM gone) OR confirmation_status = 'Deleted' AS deleted,
        coalesce(d.lookup_value::INTEGER, 0) AS weight,
        coalesce(patient_case_name, p.lookup_value) AS filled,
        CASE WHEN payer_scenario LIKE '%Self%' OR filled = '-' THEN 'Selfpay' ELSE filled END AS payer
    FROM combined AS c
    LEFT JOIN load_lookups AS d ON d.lookup = 'done' AND d.lookup_key = confirmation_status
    LEFT JOIN load_lookups AS p ON p.lookup = 'patient' AND p.lookup_key = @patient_number(patient_id)
)
SELECT decided.* EXCLUDE (deleted, weight, filled, payer) REPLACE (
    CASE WHEN deleted THEN 'Deleted' ELSE confirmation_status END AS confirmation_status,
    CASE WHEN deleted THEN 0 ELSE weight END AS done,
    CASE WHEN deleted OR end_date < start_date THEN 0
         ELSE epoch(end_date - start_date) / 3600 * weight END AS time_hours,
    payer AS patient_case_name,
    lookup_value AS case_name_id
)
FROM decided LEFT JOIN load_lookups ON lookup = 'insurer' AND lookup_key = payer
