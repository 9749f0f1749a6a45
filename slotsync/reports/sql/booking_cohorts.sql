SELECT
    creation_week, weeks_ahead, count(*) AS bookings, count(*) FILTER (done > 0) AS completed,
    max(share) AS cumulative_share
FROM (
    SELECT
        done,
        @friday(created_date) AS creation_week,
        ((@friday(start_date) - creation_week) // 7)::INTEGER AS weeks_ahead,
        cume_dist() OVER (PARTITION BY creation_week ORDER BY weeks_ahead) AS share
    FROM appt_target
    WHERE confirmation_status IS DISTINCT FROM 'Deleted'
      AND created_date IS NOT NULL AND start_date IS NOT NULL
)
GROUP BY creation_week, weeks_ahead
