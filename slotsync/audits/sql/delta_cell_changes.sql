-- uses: change_delta, current_mirror_records
WITH sides AS (
    SELECT * FROM change_delta WHERE change_type <> 'new'
    UNION ALL
    SELECT 'old', * FROM current_mirror_records SEMI JOIN change_delta USING (appt_id)
), texts AS (
    SELECT hours, COLUMNS(* EXCLUDE hours)::VARCHAR
    FROM (SELECT time_hours AS hours, * REPLACE (printf('%.6f', time_hours + 0) AS time_hours) FROM sides)
), cells AS (
    FROM texts
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (hours, change_type, appt_id))))
)
SELECT appt_id, column_name, n.change_type, o.cell AS old_value, n.cell AS new_value
FROM cells AS n JOIN cells AS o USING (appt_id, column_name)
WHERE n.change_type <> 'old' AND o.change_type = 'old' AND coalesce(
    CASE WHEN column_name = 'time_hours' THEN abs(n.hours - o.hours) > 0.000001 END,
    n.cell IS DISTINCT FROM o.cell)
