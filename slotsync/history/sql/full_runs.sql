SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_num
FROM sync_runs
WHERE outcome = 'complete' AND run_at IN (SELECT run_at FROM appt_snapshots)
