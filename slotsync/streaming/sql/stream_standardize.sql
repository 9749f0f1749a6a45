-- uses: load_lookups
WITH deliveries AS (
    SELECT DISTINCT
        fetch_seq, run_at,
        replace(COLUMNS(* EXCLUDE (fetch_seq, run_at, fetched_at, slice_date)), '´', '')
    FROM appt_snapshots
), clean AS (
    SELECT
        fetch_seq, run_at,
        @plain_id(d.appt_id) AS appt_id,
        @clean_status(d.confirmation_status) AS confirmation_status,
        @read_time(d.created_date) AS created_date,
        @read_time(d.last_modified_date) AS last_modified_date,
        nullif(@trimmed(d.location_name), '') AS location_name,
        @plain_id(d.patient_id) AS patient_id,
        @title_case(d.patient_full_name) AS patient_full_name,
        @plain_id(d.patient_case_id) AS patient_case_id,
        @clean_name(d.patient_case_name) AS patient_case_name,
        @clean_name(d.payer_scenario) AS payer_scenario,
        @read_time(d.start_date) AS start_date,
        @read_time(d.end_date) AS end_date,
        @clean_name(d.appointment_reason) AS appointment_reason,
        @clean_name(d.provider) AS provider
    FROM deliveries AS d
)
SELECT
    clean.*,
    s.lookup_value AS service,
    coalesce(d.lookup_value::INTEGER, 0) AS done,
    start_date::DATE AS start_only_date,
    @week_label(start_date) AS week_date,
    strftime(start_date, '%m/%y') AS month_date,
    month(start_date)::INTEGER AS month_num,
    week(start_date)::INTEGER AS week_num,
    CASE WHEN end_date < start_date THEN 0 ELSE epoch(end_date - start_date) / 3600 END * done
        AS time_hours,
    @week_label(created_date) AS creation_week_date
FROM clean
LEFT JOIN load_lookups AS s ON s.lookup = 'service' AND s.lookup_key = appointment_reason
LEFT JOIN load_lookups AS d ON d.lookup = 'done' AND d.lookup_key = confirmation_status
WHERE appt_id IS NOT NULL
