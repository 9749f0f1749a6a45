WITH cells AS (
    SELECT column_name, cell, coalesce(@trimmed(cell), '') = '' AS blank, CASE
        WHEN column_name IN ('created_date', 'last_modified_date', 'start_date', 'end_date')
            THEN 'datetime'
        WHEN column_name IN ('start_only_date', 'month_date') THEN 'date'
        WHEN column_name IN ('patient_id', 'patient_case_id', 'done', 'month_num', 'week_num')
            THEN 'integer'
        WHEN column_name = 'time_hours' THEN 'float'
        ELSE 'string' END AS declared_type
    FROM appt_mirror UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_num)))
)
SELECT
    column_name, declared_type,
    count(*) FILTER (blank) AS blank_cells,
    count(*) FILTER (NOT blank AND CASE declared_type
        WHEN 'string' THEN false
        WHEN 'float' THEN @read_number(cell) IS NULL
        WHEN 'integer' THEN coalesce(@read_number(cell) <> trunc(@read_number(cell)), true)
        ELSE @read_time(cell) IS NULL END) AS bad_cells,
    count(DISTINCT cell) FILTER (NOT blank) AS distinct_values,
    coalesce(max(length(cell)), 0)::INTEGER AS max_length
FROM cells GROUP BY column_name, declared_type
