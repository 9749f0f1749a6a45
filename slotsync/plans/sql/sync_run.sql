-- uses: change_delta, merged_delta, mirror_typed_read, standardize_extract
WITH published AS (SELECT * FROM change_delta WHERE EXISTS (FROM standardize_extract))
SELECT 'target' AS sink, * FROM appt_target ANTI JOIN merged_delta USING (appt_id)
UNION ALL
SELECT 'target', * FROM merged_delta
UNION ALL
SELECT 'mirror', * EXCLUDE row_num FROM mirror_typed_read ANTI JOIN published USING (appt_id)
UNION ALL
SELECT 'mirror', p.* EXCLUDE change_type
FROM published AS p LEFT JOIN mirror_typed_read AS m ON m.appt_id = p.appt_id
