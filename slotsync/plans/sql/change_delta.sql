-- uses: reconcile_snapshot, current_mirror_records, standardize_extract
SELECT
    CASE WHEN o.appt_id IS NULL THEN 'new'
         WHEN r.appt_id IN (SELECT appt_id FROM standardize_extract) THEN 'changed'
         ELSE 'deleted' END AS change_type,
    r.*
FROM reconcile_snapshot AS r LEFT JOIN current_mirror_records AS o ON o.appt_id = r.appt_id
WHERE o.appt_id IS NULL
   OR abs(r.time_hours - o.time_hours) > 0.000001
   OR struct_update(r, time_hours := r.time_hours IS NULL)
      IS DISTINCT FROM struct_update(o, time_hours := o.time_hours IS NULL)
