WITH typed AS (
    SELECT
        row_num, week_date,
        @read_number(m.done) AS done,
        @read_number(m.month_num) AS month_num,
        @read_number(m.time_hours) AS time_hours,
        @read_time(m.start_date) AS start_date
    FROM appt_mirror AS m
), broken AS (
    SELECT row_num, unnest([
        CASE WHEN done = 0 OR done = 1 THEN NULL ELSE 'done_binary' END,
        CASE WHEN month_num NOT BETWEEN 1 AND 12 THEN 'month_range' END,
        CASE WHEN time_hours < 0 THEN 'time_negative' END,
        CASE WHEN NOT regexp_full_match(week_date, '(\d\d/\d\d-\d\d/\d\d/\d\d)?') THEN 'week_format' END,
        CASE WHEN month(start_date) <> coalesce(month_num, 0) THEN 'month_matches_start' END
    ]) AS rule
    FROM typed
)
SELECT rule, count(*) AS violations, min(row_num) AS first_row_num
FROM broken WHERE rule IS NOT NULL GROUP BY rule
