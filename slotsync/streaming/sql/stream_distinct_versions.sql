SELECT appt_id, last_modified_date, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (
    SELECT
        fetched_at, @plain_id(s.appt_id) AS appt_id,
        @read_time(s.last_modified_date) AS last_modified_date
    FROM appt_snapshots AS s
)
WHERE appt_id IS NOT NULL
GROUP BY appt_id, last_modified_date
