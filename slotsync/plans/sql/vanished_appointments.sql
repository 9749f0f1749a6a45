-- uses: mirror_typed_read, current_mirror_records
SELECT
    appt_id,
    count(*) AS rows_in_window,
    min(m.start_date) AS first_start,
    bool_or(c.confirmation_status IS NOT DISTINCT FROM 'Deleted') AS already_deleted
FROM mirror_typed_read AS m
JOIN current_mirror_records AS c USING (appt_id)
ANTI JOIN (SELECT @plain_id(e.appt_id) AS appt_id FROM appt_extract AS e) USING (appt_id)
WHERE m.start_date BETWEEN TIMESTAMP '2024-11-16' AND TIMESTAMP '2025-02-16'
GROUP BY appt_id
