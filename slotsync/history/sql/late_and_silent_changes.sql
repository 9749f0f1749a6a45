-- uses: sightings
SELECT
    later.appt_id, later.run_at, later.last_modified_date,
    earlier.last_modified_date AS previous_modified_date,
    CASE WHEN later.last_modified_date IS NULL THEN 'no_stamp'
         WHEN later.last_modified_date < later.run_at::DATE - INTERVAL 10 DAY THEN 'too_old'
         WHEN later.last_modified_date <= earlier.last_modified_date THEN 'not_advanced' END AS problem
FROM sightings AS later
ASOF JOIN sightings AS earlier ON later.appt_id = earlier.appt_id AND later.run_at > earlier.run_at
WHERE problem IS NOT NULL AND (
    later.confirmation_status <> earlier.confirmation_status OR later.provider <> earlier.provider
    OR later.start_date <> earlier.start_date OR later.end_date <> earlier.end_date)
