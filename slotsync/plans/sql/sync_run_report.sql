-- uses: standardize_extract, reconcile_snapshot, change_delta, staged_delta
UNPIVOT (
    SELECT
        (SELECT count(*) FROM (
            SELECT DISTINCT coalesce(COLUMNS(* EXCLUDE row_num), '') FROM master_catalog
        )) AS catalog_rows,
        (SELECT count(*) FROM patients) AS patient_rows,
        (SELECT count(*) FROM insurers) AS insurer_rows,
        (SELECT count(*) FROM appt_mirror) AS mirror_rows,
        (SELECT count(*) FROM appt_extract) AS extract_rows,
        (SELECT count(*) FROM standardize_extract) AS standardized,
        (SELECT count(*) FROM reconcile_snapshot) AS reconciled,
        count(*) FILTER (change_type = 'new') AS "new",
        count(*) FILTER (change_type = 'changed') AS changed,
        count(*) FILTER (change_type = 'deleted') AS deleted,
        (SELECT count(*) FROM staged_delta) AS staged,
        count(*) - (SELECT count(*) FROM staged_delta) AS not_staged
    FROM change_delta
) ON COLUMNS(*) INTO NAME metric VALUE row_count
