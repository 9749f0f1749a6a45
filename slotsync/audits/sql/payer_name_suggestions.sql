WITH unlisted AS (
    SELECT patient_case_name, count(*) AS appointments, lower(@trimmed(patient_case_name)) AS written
    FROM appt_target ANTI JOIN insurers ON case_name = patient_case_name
    WHERE patient_case_name <> ''
    GROUP BY patient_case_name
), listed AS (
    SELECT DISTINCT case_name, lower(@trimmed(case_name)) AS meant FROM insurers WHERE case_name <> ''
), measured AS (
    -- levenshtein counts bytes, so each wide character is first swapped for a control character.
    SELECT
        patient_case_name, case_name,
        array_to_string(list_sort(list_distinct(
            regexp_extract_all(written || meant, '[^\x00-\x7f]'))), '') AS wide,
        array_to_string([chr(code::INTEGER) FOR code IN range(14, 28)], '') AS narrow,
        levenshtein(translate(written, wide, narrow), translate(meant, wide, narrow)) AS distance
    FROM unlisted JOIN listed ON length(meant) BETWEEN length(written) - 3 AND length(written) + 3
), nearest AS (
    SELECT * FROM measured WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY patient_case_name ORDER BY distance, case_name) = 1
)
SELECT patient_case_name, appointments, case_name AS suggested_name, distance::INTEGER AS distance
FROM unlisted LEFT JOIN nearest USING (patient_case_name)
