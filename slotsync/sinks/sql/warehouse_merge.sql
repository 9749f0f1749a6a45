WITH winners AS (
    SELECT * EXCLUDE load_seq FROM appt_staging
    QUALIFY row_number() OVER (
        PARTITION BY appt_id
        ORDER BY last_modified_date DESC NULLS LAST, start_date DESC NULLS LAST, load_seq DESC) = 1
), written AS (
    SELECT s.*, if(t.appt_id IS NULL, 'inserted', 'updated') AS action
    FROM winners AS s LEFT JOIN appt_target AS t ON t.appt_id = s.appt_id
    WHERE t.appt_id IS NULL
       OR abs(s.time_hours - t.time_hours) > 0.000001
       OR @guarded_values(s) IS DISTINCT FROM @guarded_values(t)
)
SELECT * FROM written
UNION ALL
SELECT *, 'kept' FROM appt_target ANTI JOIN written USING (appt_id)
