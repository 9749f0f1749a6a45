-- uses: full_runs, sightings
WITH pairs AS (
    SELECT
        coalesce(later.run_num, earlier.run_num + 1) AS run_num,
        later.appt_id IS NOT NULL AS present, earlier.appt_id IS NOT NULL AS was_present,
        earlier.start_date
    FROM sightings AS later
    FULL JOIN sightings AS earlier
        ON later.appt_id = earlier.appt_id AND later.run_num = earlier.run_num + 1
)
SELECT
    r.run_at, p.run_at AS previous_run_at,
    count(*) FILTER (NOT was_present) AS added,
    count(*) FILTER (present AND was_present) AS kept,
    count(*) FILTER (NOT present AND start_date BETWEEN
        r.run_at::DATE - INTERVAL 1 MONTH AND r.run_at::DATE + INTERVAL 2 MONTH) AS vanished,
    count(*) FILTER (NOT present) - vanished AS out_of_window
FROM full_runs AS r
JOIN full_runs AS p ON p.run_num = r.run_num - 1
LEFT JOIN pairs ON pairs.run_num = r.run_num
GROUP BY r.run_at, p.run_at
