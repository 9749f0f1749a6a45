-- uses: sightings
SELECT
    later.appt_id, earlier.run_at AS last_seen_at, later.run_at AS back_at,
    (later.run_num - earlier.run_num - 1)::INTEGER AS missed_runs
FROM sightings AS later
ASOF JOIN sightings AS earlier ON later.appt_id = earlier.appt_id AND later.run_at > earlier.run_at
WHERE missed_runs > 0
