WITH visits AS (
    SELECT
        patient_id, start_date,
        date_trunc('month', min(start_date) OVER (PARTITION BY patient_id))::DATE AS cohort_month
    FROM appt_target WHERE done > 0 AND start_date IS NOT NULL AND patient_id <> ''
), cohorts AS (
    SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY cohort_month
)
SELECT
    cohort_month, date_diff('month', cohort_month, start_date)::INTEGER AS months_since,
    count(DISTINCT patient_id) AS active_patients, cohort_size,
    active_patients / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
