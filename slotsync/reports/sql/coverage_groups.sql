WITH RECURSIVE holdings AS (
    SELECT DISTINCT patient_id, nullif(patient_case_id, '') AS case_id
    FROM appt_target WHERE patient_id <> ''
), reachable(patient_id, relative) AS (
    SELECT patient_id, patient_id FROM holdings
    UNION
    SELECT r.patient_id, other.patient_id
    FROM reachable AS r
    JOIN holdings AS own ON own.patient_id = r.relative
    JOIN holdings AS other ON other.case_id = own.case_id
)
SELECT
    r.patient_id, min(r.relative) AS group_id, count(DISTINCT r.relative) AS group_patients,
    count(DISTINCT case_id) AS group_cases
FROM reachable AS r JOIN holdings AS h ON h.patient_id = r.relative
GROUP BY r.patient_id
