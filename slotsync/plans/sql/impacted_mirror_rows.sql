-- uses: reconcile_snapshot
SELECT * FROM appt_mirror WHERE @plain_id(appt_id) IN (SELECT appt_id FROM reconcile_snapshot)
