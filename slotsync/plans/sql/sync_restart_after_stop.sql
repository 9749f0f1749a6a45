-- uses: standardize_extract, change_delta, staged_delta, merged_delta
WITH counts AS (
    SELECT
        count(*) AS delta,
        count(*) FILTER (appt_id IN (SELECT appt_id FROM staged_delta)) AS staged,
        count(*) FILTER (change_type = 'new') AS appended,
        (SELECT count(*) FROM merged_delta ANTI JOIN appt_target USING (appt_id)) AS inserted,
        (SELECT count(*) FROM merged_delta SEMI JOIN appt_target USING (appt_id)) AS updated
    FROM change_delta WHERE EXISTS (FROM standardize_extract)
)
SELECT
    attempt,
    if(attempt < 3, delta, 0) AS delta_rows,
    if(attempt < 3, staged, 0) AS staged_rows,
    if(attempt = 1, inserted, 0) AS target_inserted,
    if(attempt = 1, updated, 0) AS target_updated,
    if(attempt = 2, delta - appended, 0) AS mirror_replaced,
    if(attempt = 2, appended, 0) AS mirror_appended,
    (SELECT count(*) FROM appt_target) + inserted AS target_rows,
    (SELECT count(*) FROM appt_mirror) + if(attempt = 1, 0, appended) AS mirror_rows
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM counts)
