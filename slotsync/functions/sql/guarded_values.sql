row(
    coalesce($cell.confirmation_status, ''), $cell.created_date, $cell.last_modified_date,
    coalesce($cell.location_name, ''), coalesce($cell.patient_id, ''),
    coalesce($cell.patient_full_name, ''), coalesce($cell.patient_case_name, ''),
    coalesce($cell.payer_scenario, ''), $cell.start_date, $cell.end_date,
    coalesce($cell.appointment_reason, ''), coalesce($cell.provider, ''),
    coalesce($cell.service, ''), $cell.done, $cell.start_only_date, coalesce($cell.week_date, ''),
    coalesce($cell.month_date, ''), $cell.month_num, $cell.week_num, $cell.time_hours IS NULL,
    coalesce($cell.creation_week_date, '')
)
