WITH patches AS (
    SELECT * FROM appt_staging QUALIFY load_seq = max(load_seq) OVER (PARTITION BY appt_id)
)
SELECT
    t.* REPLACE (
        if(load_seq IS NULL, t.confirmation_status, p.confirmation_status) AS confirmation_status,
        if(load_seq IS NULL, t.done, p.done) AS done,
        if(load_seq IS NULL, t.time_hours, p.time_hours) AS time_hours
    ),
    load_seq IS NOT NULL AS patched
FROM appt_target AS t LEFT JOIN patches AS p ON p.appt_id = t.appt_id
