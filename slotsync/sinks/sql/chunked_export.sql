SELECT
    chunk_num,
    if(chunk_num = 1, 1, min(place) + 1) AS start_row,
    count(*) AS row_count,
    min(load_seq) AS first_load_seq,
    max(load_seq) AS last_load_seq
FROM (
    SELECT load_seq, row_number() OVER (ORDER BY load_seq) AS place, (place + 499) // 500 AS chunk_num
    FROM appt_staging
)
GROUP BY chunk_num
