SELECT
    location_name, start_date::DATE AS visit_day,
    count(*) AS due,
    count(*) FILTER (confirmation_status = 'No-Show') AS no_shows,
    (sum(due) OVER recent)::BIGINT AS due_28d,
    (sum(no_shows) OVER recent)::BIGINT AS no_shows_28d,
    no_shows_28d / due_28d AS rate_28d
FROM appt_target
WHERE confirmation_status IN ('Check-Out', 'No-Show') AND start_date IS NOT NULL
GROUP BY location_name, visit_day
WINDOW recent AS (PARTITION BY location_name ORDER BY visit_day RANGE INTERVAL 27 DAY PRECEDING)
