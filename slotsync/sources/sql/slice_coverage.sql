WITH slices AS (
    SELECT
        run_at,
        (run_at - INTERVAL 1 MONTH)::DATE AS window_start,
        (run_at + INTERVAL 2 MONTH)::DATE AS window_end,
        unnest(generate_series(window_start, window_end, INTERVAL 8 DAY))::DATE AS slice_date
    FROM sync_runs
)
SELECT
    run_at, slice_date, strftime(slice_date, '%m/%d/%Y') AS slice_label, window_start, window_end,
    count(DISTINCT fetch_seq) AS fetched_rows
FROM slices LEFT JOIN appt_snapshots USING (run_at, slice_date)
GROUP BY ALL
