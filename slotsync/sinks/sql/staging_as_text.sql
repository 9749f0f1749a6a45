SELECT load_seq, coalesce(COLUMNS(* EXCLUDE load_seq)::VARCHAR, '')
FROM (
    SELECT * REPLACE (
        strftime(created_date, '%m/%d/%Y %H:%M:%S') AS created_date,
        strftime(last_modified_date, '%m/%d/%Y %H:%M:%S') AS last_modified_date,
        strftime(start_date, '%m/%d/%Y %H:%M:%S') AS start_date,
        strftime(end_date, '%m/%d/%Y %H:%M:%S') AS end_date,
        strftime(start_only_date, '%m/%d/%Y') AS start_only_date
    )
    FROM appt_staging
)
