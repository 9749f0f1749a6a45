WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY appt_id) AS copies
    FROM (SELECT * REPLACE (@plain_id(m.appt_id) AS appt_id) FROM appt_mirror AS m)
    WHERE appt_id IS NOT NULL
    QUALIFY row_num = max(row_num) OVER (PARTITION BY appt_id)
)
SELECT
    appt_id, row_num AS old_row_num, 1 + row_number() OVER (ORDER BY row_num) AS new_row_num, copies,
    coalesce(COLUMNS(* EXCLUDE (appt_id, row_num, copies, stray)), '')
FROM kept
