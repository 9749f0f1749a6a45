SELECT
    c.appt_id AS cancelled_id, r.appt_id AS refill_id, provider, start_date,
    epoch(r.created_date - c.last_modified_date) / 3600 AS wait_hours
FROM appt_target AS c JOIN appt_target AS r USING (provider, start_date)
WHERE c.confirmation_status = 'Cancelled' AND provider <> '' AND r.appt_id <> c.appt_id
  AND wait_hours > 0 AND wait_hours <= 168
