SELECT appt_id, provider, start_date, end_date, start_date::DATE AS work_day
FROM appt_target
WHERE provider <> '' AND end_date > start_date
  AND coalesce(confirmation_status, '') NOT IN ('Deleted', 'Cancelled')
