-- uses: sightings
SELECT
    t.appt_id, t.start_date, s.run_at AS known_at, s.confirmation_status AS known_status,
    s.start_date AS known_start
FROM appt_target AS t
ASOF JOIN sightings AS s ON s.appt_id = t.appt_id AND t.start_date - INTERVAL 24 HOUR >= s.run_at
