-- uses: provider_bookings
WITH measured AS (
    SELECT
        *,
        max(end_date) OVER (
            PARTITION BY provider, work_day ORDER BY start_date, appt_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until,
        (SELECT count(*) FROM provider_bookings AS o
         WHERE o.provider = b.provider AND o.work_day = b.work_day
           AND o.start_date <= b.start_date AND b.start_date < o.end_date) AS in_progress
    FROM provider_bookings AS b
)
SELECT
    provider, work_day,
    count(*) AS bookings,
    sum(epoch(end_date - start_date)) / 60 AS booked_minutes,
    sum(greatest(epoch(end_date - greatest(start_date, busy_until)), 0)) / 60 AS busy_minutes,
    epoch(max(end_date) - min(start_date)) / 60 AS span_minutes,
    max(in_progress)::INTEGER AS peak_overlap
FROM measured GROUP BY provider, work_day
