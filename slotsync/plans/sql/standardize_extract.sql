-- uses: clean_text_fields, parse_ids_and_times, calendar_columns, load_lookups
WITH enriched AS (
    SELECT
        fetch_seq, appt_id, confirmation_status, created_date, last_modified_date, location_name,
        patient_id, patient_full_name, patient_case_id, patient_case_name, payer_scenario,
        start_date, end_date, appointment_reason, provider,
        s.lookup_value AS service,
        coalesce(d.lookup_value::INTEGER, 0) AS done,
        start_only_date, week_date, month_date, month_num, week_num,
        CASE WHEN end_date < start_date THEN 0 ELSE epoch(end_date - start_date) / 3600 END * done
            AS time_hours,
        creation_week_date
    FROM clean_text_fields
    JOIN parse_ids_and_times USING (fetch_seq)
    JOIN calendar_columns USING (fetch_seq)
    LEFT JOIN load_lookups AS s ON s.lookup = 'service' AND s.lookup_key = appointment_reason
    LEFT JOIN load_lookups AS d ON d.lookup = 'done' AND d.lookup_key = confirmation_status
    WHERE appt_id IS NOT NULL
)
SELECT min(fetch_seq) AS fetch_seq, * EXCLUDE fetch_seq FROM enriched GROUP BY ALL
