SELECT appt_id, max(load_seq) AS load_seq, if(count(id) > 0, 'updated', 'inserted') AS action
FROM appt_staging
LEFT JOIN (SELECT DISTINCT @plain_id(appt_id) AS id FROM appt_mirror) ON id = appt_id
GROUP BY appt_id
