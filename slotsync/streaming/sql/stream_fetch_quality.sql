SELECT
    time_bucket(INTERVAL 10 MINUTE, fetched_at) AS period_start,
    count(*) AS fetched_rows,
    count(*) FILTER (@plain_id(appt_id) IS NULL) AS missing_ids,
    count(*) FILTER (@read_time(start_date) IS NULL) AS bad_starts,
    count(*) FILTER (@read_time(end_date) < @read_time(start_date)) AS negative_durations
FROM appt_snapshots GROUP BY period_start
