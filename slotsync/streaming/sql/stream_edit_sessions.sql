WITH marked AS (
    SELECT *, last_modified_date - lag(last_modified_date) OVER (
        PARTITION BY provider ORDER BY last_modified_date) > INTERVAL 30 MINUTE AS paused
    FROM appt_staging WHERE provider <> '' AND last_modified_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY provider ORDER BY last_modified_date) AS burst
    FROM marked
)
SELECT
    provider, min(last_modified_date) AS first_edit, max(last_modified_date) AS last_edit,
    count(*) AS edits, count(*) FILTER (confirmation_status = 'Cancelled') AS cancellations
FROM numbered GROUP BY provider, burst
