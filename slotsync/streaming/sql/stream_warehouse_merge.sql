-- uses: latest_version
SELECT * FROM appt_target ANTI JOIN latest_version USING (appt_id)
UNION ALL BY NAME
SELECT * EXCLUDE versions FROM latest_version
