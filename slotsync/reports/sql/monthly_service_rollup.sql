SELECT
    CASE grouping(month_date, location_name, service)
        WHEN 0 THEN 'service' WHEN 1 THEN 'location' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    month_date, location_name, service,
    count(*) AS appointments,
    count(*) FILTER (done > 0) AS completed,
    coalesce(sum(time_hours), 0) AS hours,
    count(DISTINCT nullif(patient_id, '')) AS patients
FROM appt_target
WHERE confirmation_status IS DISTINCT FROM 'Deleted'
GROUP BY ROLLUP (month_date, location_name, service)
HAVING appointments > 0
