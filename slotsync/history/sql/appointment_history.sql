-- uses: sightings
WITH marked AS (
    SELECT *, (confirmation_status, provider, start_date, end_date) IS DISTINCT FROM
        lag((confirmation_status, provider, start_date, end_date)) OVER in_order AS begins
    FROM sightings WINDOW in_order AS (PARTITION BY appt_id ORDER BY run_at)
), numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY appt_id ORDER BY run_at)::INTEGER AS version_num
    FROM marked
)
SELECT
    appt_id, version_num, confirmation_status, provider, start_date, end_date,
    min(run_at) AS valid_from,
    lead(min(run_at)) OVER (PARTITION BY appt_id ORDER BY version_num) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY appt_id, version_num, confirmation_status, provider, start_date, end_date
