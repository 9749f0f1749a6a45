WITH RECURSIVE missed AS (
    SELECT * FROM appt_target WHERE confirmation_status IN ('Cancelled', 'No-Show')
), links AS (
    SELECT m.appt_id, first(c.appt_id ORDER BY c.created_date, c.appt_id) AS next_id
    FROM missed AS m JOIN appt_target AS c USING (patient_id, appointment_reason)
    WHERE patient_id <> '' AND appointment_reason <> ''
      AND c.created_date > m.created_date AND c.created_date > m.last_modified_date
      AND c.created_date <= m.last_modified_date + INTERVAL 336 HOUR
    GROUP BY m.appt_id
), walks(appt_id, final_id, hops) AS (
    SELECT appt_id, appt_id, 0 FROM missed
    UNION ALL
    SELECT w.appt_id, next_id, hops + 1 FROM walks AS w JOIN links AS l ON l.appt_id = w.final_id
)
SELECT w.appt_id, next_id, final_id, t.confirmation_status AS final_status, hops
FROM walks AS w
JOIN appt_target AS t ON t.appt_id = w.final_id
LEFT JOIN links AS l ON l.appt_id = w.appt_id
QUALIFY hops = max(hops) OVER (PARTITION BY w.appt_id)
