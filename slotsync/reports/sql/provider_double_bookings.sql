-- uses: provider_bookings
SELECT
    a.appt_id AS first_id, b.appt_id AS second_id, a.provider,
    greatest(a.start_date, b.start_date) AS overlap_start,
    epoch(least(a.end_date, b.end_date) - overlap_start) / 60 AS overlap_minutes
FROM provider_bookings AS a
JOIN provider_bookings AS b
    ON a.provider = b.provider AND a.appt_id < b.appt_id
    AND a.start_date < b.end_date AND b.start_date < a.end_date
