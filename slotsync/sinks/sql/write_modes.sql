WITH stored AS (
    SELECT unnest([1, 2, 3]) AS step, appt_id, time_hours, last_modified_date FROM appt_target
    UNION ALL
    SELECT unnest([3, 4]), appt_id, time_hours, last_modified_date FROM appt_staging
)
SELECT
    step, write_mode, step <> 2 AS accepted,
    count(appt_id) AS row_count,
    count(DISTINCT appt_id) AS distinct_ids,
    coalesce(sum(time_hours), 0) AS total_hours,
    max(last_modified_date) AS last_modified
FROM (VALUES (1, 'fail'), (2, 'fail'), (3, 'append'), (4, 'replace')) AS loads(step, write_mode)
LEFT JOIN stored USING (step)
GROUP BY step, write_mode
