-- uses: sightings
SELECT
    earlier.confirmation_status AS from_status,
    later.confirmation_status AS to_status,
    count(*) AS transitions,
    count(DISTINCT later.appt_id) AS appointments,
    count(*) FILTER (later.start_date <> earlier.start_date) AS rescheduled,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM sightings AS later
ASOF JOIN sightings AS earlier ON later.appt_id = earlier.appt_id AND later.run_at > earlier.run_at
GROUP BY from_status, to_status
