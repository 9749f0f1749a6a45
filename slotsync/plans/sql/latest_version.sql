SELECT *, count(*) OVER (PARTITION BY appt_id) AS versions
FROM appt_staging
QUALIFY row_number() OVER (
    PARTITION BY appt_id
    ORDER BY last_modified_date DESC NULLS LAST, start_date DESC NULLS LAST, load_seq DESC) = 1
