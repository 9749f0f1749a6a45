SELECT slice_date, warning, count(*) AS row_count, count(*) FILTER (@trimmed(cell) <> '') AS unreadable
FROM appt_extract
UNPIVOT INCLUDE NULLS (cell FOR warning IN (created_date, last_modified_date, start_date, end_date))
WHERE @read_time(cell) IS NULL
GROUP BY slice_date, warning
UNION ALL
SELECT slice_date, 'negative_duration', count(*), 0
FROM appt_extract
WHERE @read_time(end_date) < @read_time(start_date)
GROUP BY slice_date
