WITH weeks AS (
    SELECT
        provider, @friday(start_date) AS week_start,
        count(*) AS appointments,
        count(*) FILTER (done > 0) AS completed,
        count(DISTINCT nullif(patient_id, '')) AS patients,
        coalesce(sum(time_hours), 0) AS hours
    FROM appt_target
    WHERE confirmation_status IS DISTINCT FROM 'Deleted' AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(p.hours, 0) AS previous_week_hours
FROM weeks AS w
LEFT JOIN weeks AS p ON p.provider IS NOT DISTINCT FROM w.provider AND p.week_start = w.week_start - 7
