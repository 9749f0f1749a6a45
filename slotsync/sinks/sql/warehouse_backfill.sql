-- uses: current_mirror_records
SELECT s.*, if(t.appt_id IS NULL, 'inserted', 'updated') AS action
FROM current_mirror_records AS s LEFT JOIN appt_target AS t ON t.appt_id = s.appt_id
WHERE t.appt_id IS NULL
   OR abs(s.time_hours - t.time_hours) > 0.000001
   OR @guarded_values(s) IS DISTINCT FROM @guarded_values(t)
   OR coalesce(s.patient_case_id, '') <> coalesce(t.patient_case_id, '')
   OR coalesce(s.case_name_id, '') <> coalesce(t.case_name_id, '')
