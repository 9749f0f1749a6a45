SELECT
    location_name, week_date,
    count(*) FILTER (confirmation_status = 'Scheduled') AS scheduled,
    count(*) FILTER (confirmation_status = 'Confirmed') AS confirmed,
    count(*) FILTER (confirmation_status = 'Check-Out') AS checked_out,
    count(*) FILTER (confirmation_status = 'Cancelled') AS cancelled,
    count(*) FILTER (confirmation_status = 'No-Show') AS no_show,
    count(*) FILTER (confirmation_status = 'Deleted') AS deleted,
    count(*) - scheduled - confirmed - checked_out - cancelled - no_show - deleted AS other_status,
    avg(if(done > 0, 1, 0)) FILTER (confirmation_status IS DISTINCT FROM 'Deleted') AS completion_rate
FROM appt_target GROUP BY location_name, week_date
