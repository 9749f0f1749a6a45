SELECT
    location_name, month_date, nullif(nullif(case_name_id, ''), 'None') AS payer,
    count(*) AS visits,
    coalesce(sum(time_hours), 0) AS hours,
    count(*) / sum(count(*)) OVER (PARTITION BY location_name, month_date) AS share,
    rank() OVER (PARTITION BY location_name, month_date ORDER BY count(*) DESC)::INTEGER AS payer_rank
FROM appt_target WHERE done > 0 GROUP BY location_name, month_date, payer
