-- uses: mirror_typed_read
SELECT * EXCLUDE row_num
FROM mirror_typed_read
WHERE appt_id IS NOT NULL
QUALIFY row_num = max(row_num) OVER (PARTITION BY appt_id)
