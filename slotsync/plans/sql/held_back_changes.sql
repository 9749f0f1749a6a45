-- uses: change_delta, staged_delta
SELECT
    appt_id, change_type, last_modified_date,
    CASE WHEN last_modified_date < TIMESTAMP '2024-12-06' THEN 'too_old'
         WHEN last_modified_date > TIMESTAMP '2024-12-17' THEN 'in_future'
         ELSE 'no_stamp' END AS reason
FROM change_delta ANTI JOIN staged_delta USING (appt_id)
