-- uses: current_mirror_records
WITH sides AS (
    SELECT
        coalesce(m.appt_id, t.appt_id) AS appt_id,
        CASE WHEN t.appt_id IS NULL THEN 'only_mirror'
             WHEN m.appt_id IS NULL THEN 'only_target'
             WHEN m.confirmation_status = 'Deleted' AND t.confirmation_status IS DISTINCT FROM 'Deleted'
                 THEN 'missed_deletion'
             ELSE 'different' END AS drift,
        coalesce(abs(m.time_hours - t.time_hours) <= 0.000001, false) AS close_hours,
        to_json(m) AS mirrored,
        to_json(t) AS stored
    FROM current_mirror_records AS m FULL JOIN appt_target AS t ON t.appt_id = m.appt_id
)
SELECT appt_id, drift, CASE WHEN drift NOT LIKE 'only%' THEN array_to_string([
    field FOR field IN json_keys(mirrored)
    IF coalesce(mirrored ->> field, '') <> coalesce(stored ->> field, '')
        AND NOT (field = 'time_hours' AND close_hours)
], ',') END AS differing_columns
FROM sides
WHERE drift LIKE 'only%' OR differing_columns <> ''
