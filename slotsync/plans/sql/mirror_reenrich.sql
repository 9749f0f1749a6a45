-- uses: current_mirror_records, load_lookups
WITH decided AS (
    SELECT
        c.*,
        coalesce(s.lookup_value, service) AS mapped_service,
        if(confirmation_status = 'Deleted', 0, coalesce(d.lookup_value::INTEGER, 0)) AS weight,
        coalesce(patient_case_name, p.lookup_value) AS filled,
        CASE WHEN payer_scenario LIKE '%Self%' OR filled = '-' THEN 'Selfpay' ELSE filled END AS payer
    FROM current_mirror_records AS c
    LEFT JOIN load_lookups AS s ON s.lookup = 'service' AND s.lookup_key = appointment_reason
    LEFT JOIN load_lookups AS d ON d.lookup = 'done' AND d.lookup_key = confirmation_status
    LEFT JOIN load_lookups AS p ON p.lookup = 'patient' AND p.lookup_key = @patient_number(patient_id)
), recomputed AS (
    SELECT
        appt_id,
        payer AS patient_case_name,
        mapped_service AS service,
        weight AS done,
        start_date::DATE AS start_only_date,
        @week_label(start_date) AS week_date,
        strftime(start_date, '%m/%y') AS month_date,
        month(start_date)::INTEGER AS month_num,
        week(start_date)::INTEGER AS week_num,
        CASE WHEN confirmation_status = 'Deleted' OR end_date < start_date THEN 0
             ELSE epoch(end_date - start_date) / 3600 * weight END AS time_hours,
        @week_label(created_date) AS creation_week_date,
        lookup_value AS case_name_id
    FROM decided LEFT JOIN load_lookups ON lookup = 'insurer' AND lookup_key = payer
)
SELECT r.*, list_sum([
    r.patient_case_name IS DISTINCT FROM o.patient_case_name,
    r.service IS DISTINCT FROM o.service,
    r.done IS DISTINCT FROM o.done,
    r.start_only_date IS DISTINCT FROM o.start_only_date,
    r.week_date IS DISTINCT FROM o.week_date,
    r.month_date IS DISTINCT FROM o.month_date,
    r.month_num IS DISTINCT FROM o.month_num,
    r.week_num IS DISTINCT FROM o.week_num,
    coalesce(abs(r.time_hours - o.time_hours) > 0.000001, r.time_hours IS DISTINCT FROM o.time_hours),
    r.creation_week_date IS DISTINCT FROM o.creation_week_date,
    r.case_name_id IS DISTINCT FROM o.case_name_id
])::INTEGER AS changed_columns
FROM recomputed AS r JOIN current_mirror_records AS o ON o.appt_id = r.appt_id
WHERE changed_columns > 0
