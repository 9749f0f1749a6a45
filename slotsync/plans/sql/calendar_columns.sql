-- uses: parse_ids_and_times
SELECT
    fetch_seq,
    start_date::DATE AS start_only_date,
    @week_label(start_date) AS week_date,
    strftime(start_date, '%m/%y') AS month_date,
    month(start_date)::INTEGER AS month_num,
    week(start_date)::INTEGER AS week_num,
    @week_label(created_date) AS creation_week_date
FROM parse_ids_and_times
