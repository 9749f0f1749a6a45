-- uses: full_runs
SELECT
    run_at, run_num,
    @plain_id(s.appt_id) AS appt_id,
    @clean_status(s.confirmation_status) AS confirmation_status,
    @clean_name(s.provider) AS provider,
    @read_time(s.start_date) AS start_date,
    @read_time(s.end_date) AS end_date,
    @read_time(s.last_modified_date) AS last_modified_date
FROM appt_snapshots AS s JOIN full_runs USING (run_at)
WHERE @plain_id(s.appt_id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_at, @plain_id(s.appt_id) ORDER BY fetch_seq DESC) = 1
