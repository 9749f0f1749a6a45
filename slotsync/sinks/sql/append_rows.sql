-- uses: staging_as_text
SELECT
    row_num, false AS appended,
    coalesce(COLUMNS(['appt_id', 'confirmation_status', 'last_modified_date', 'start_date']), '')
FROM appt_mirror
UNION ALL
SELECT
    (SELECT coalesce(max(row_num), 1) FROM appt_mirror) + row_number() OVER (ORDER BY load_seq),
    true, appt_id, confirmation_status, last_modified_date, start_date
FROM staging_as_text
