-- uses: latest_version
SELECT
    location_name, week_date, count(*) AS appointments, count(*) FILTER (done > 0) AS completed,
    coalesce(sum(time_hours), 0) AS hours
FROM latest_version
WHERE confirmation_status IS DISTINCT FROM 'Deleted'
GROUP BY location_name, week_date
