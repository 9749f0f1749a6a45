-- uses: staged_delta, standardize_extract
SELECT s.*
FROM staged_delta AS s LEFT JOIN appt_target AS t ON t.appt_id = s.appt_id
WHERE EXISTS (FROM standardize_extract) AND (
    t.appt_id IS NULL
    OR abs(s.time_hours - t.time_hours) > 0.000001
    OR @guarded_values(s) IS DISTINCT FROM @guarded_values(t))
