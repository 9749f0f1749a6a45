-- uses: warehouse_merge, mirror_upsert
WITH live AS (
    SELECT 'staging' AS origin, appt_id, confirmation_status FROM appt_staging
    UNION ALL SELECT 'target', appt_id, confirmation_status FROM warehouse_merge
    UNION ALL SELECT 'mirror', appt_id, confirmation_status FROM mirror_upsert
)
SELECT
    table_name,
    count(origin) AS live_rows,
    count(DISTINCT nullif(appt_id, '')) AS distinct_ids,
    count(*) FILTER (confirmation_status = 'Deleted') AS deleted_rows,
    count(origin) AS stored_rows
FROM (VALUES ('staging'), ('target'), ('mirror')) AS names(table_name)
LEFT JOIN live ON origin = table_name
GROUP BY table_name
