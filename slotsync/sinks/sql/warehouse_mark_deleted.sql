-- uses: current_mirror_records
WITH listed AS (
    SELECT * FROM appt_target WHERE appt_id IN (
        SELECT appt_id FROM current_mirror_records WHERE confirmation_status = 'Deleted')
)
SELECT *, 'updated' AS action FROM (
    SELECT * REPLACE ('Deleted' AS confirmation_status, 0 AS done, 0::DOUBLE AS time_hours)
    FROM listed
    EXCEPT SELECT * FROM listed
)
