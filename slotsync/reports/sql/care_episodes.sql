WITH marked AS (
    SELECT *, coalesce(
        start_date::DATE - lag(start_date::DATE) OVER (PARTITION BY patient_id ORDER BY start_date) > 60,
        true) AS opens
    FROM appt_target WHERE done > 0 AND start_date IS NOT NULL AND patient_id <> ''
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY patient_id ORDER BY start_date)::INTEGER AS episode_num
    FROM marked
)
SELECT
    patient_id, episode_num, min(start_date) AS first_start, max(start_date) AS last_start,
    count(*) AS visits, count(DISTINCT nullif(provider, '')) AS providers,
    coalesce(sum(time_hours), 0) AS hours
FROM numbered GROUP BY patient_id, episode_num
