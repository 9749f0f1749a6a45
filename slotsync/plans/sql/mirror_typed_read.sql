SELECT
    row_num,
    @plain_id(m.appt_id) AS appt_id,
    nullif(confirmation_status, '') AS confirmation_status,
    @read_time(m.created_date) AS created_date,
    @read_time(m.last_modified_date) AS last_modified_date,
    nullif(location_name, '') AS location_name,
    @plain_id(m.patient_id) AS patient_id,
    nullif(patient_full_name, '') AS patient_full_name,
    @plain_id(m.patient_case_id) AS patient_case_id,
    nullif(patient_case_name, '') AS patient_case_name,
    nullif(payer_scenario, '') AS payer_scenario,
    @read_time(m.start_date) AS start_date,
    @read_time(m.end_date) AS end_date,
    nullif(appointment_reason, '') AS appointment_reason,
    nullif(provider, '') AS provider,
    nullif(service, '') AS service,
    @read_integer(m.done) AS done,
    @read_time(m.start_only_date)::DATE AS start_only_date,
    nullif(week_date, '') AS week_date,
    nullif(month_date, '') AS month_date,
    @read_integer(m.month_num) AS month_num,
    @read_integer(m.week_num) AS week_num,
    @read_number(m.time_hours) AS time_hours,
    nullif(creation_week_date, '') AS creation_week_date,
    @plain_id(m.case_name_id) AS case_name_id
FROM appt_mirror AS m
