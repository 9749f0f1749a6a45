-- uses: staging_as_text
WITH incoming AS (
    SELECT * FROM staging_as_text QUALIFY load_seq = max(load_seq) OVER (PARTITION BY appt_id)
), sheet AS (
    SELECT row_num, @plain_id(m.appt_id) AS id, coalesce(COLUMNS(* EXCLUDE row_num), '')
    FROM appt_mirror AS m
)
SELECT row_num, 'kept' AS action, s.* EXCLUDE (row_num, id)
FROM sheet AS s ANTI JOIN incoming AS i ON i.appt_id = s.id
UNION ALL
SELECT row_num, 'updated', i.* EXCLUDE load_seq, stray
FROM sheet AS s JOIN incoming AS i ON i.appt_id = s.id
UNION ALL
SELECT
    (SELECT coalesce(max(row_num), 1) FROM sheet) + row_number() OVER (ORDER BY load_seq),
    'appended', i.* EXCLUDE load_seq, ''
FROM incoming AS i ANTI JOIN sheet AS s ON i.appt_id = s.id
