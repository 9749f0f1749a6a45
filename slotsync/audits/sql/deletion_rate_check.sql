-- uses: current_mirror_records
SELECT
    location_name,
    DATE '2024-11-16' + ((start_date::DATE - DATE '2024-11-16') // 8 * 8)::INTEGER AS slice_date,
    count(*) AS live_ids,
    count(*) - count(id) AS vanished_ids,
    1 - count(id) / count(*) AS vanished_share
FROM current_mirror_records
LEFT JOIN (SELECT DISTINCT @plain_id(appt_id) AS id FROM appt_extract) ON id = appt_id
WHERE confirmation_status IS DISTINCT FROM 'Deleted'
  AND start_date BETWEEN TIMESTAMP '2024-11-16' AND TIMESTAMP '2025-02-16'
GROUP BY ALL
