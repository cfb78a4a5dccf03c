WITH days AS (
    SELECT make_timestamp(epoch_us(run_started_at))::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (status = 'SUCCESS') AS success_runs,
           count(*) FILTER (status = 'PARTIAL') AS partial_runs,
           count(*) FILTER (status = 'FAILED') AS failed_runs,
           count(*) FILTER (status = 'RUNNING') AS running_runs,
           sum(symbols_failed)::BIGINT AS symbols_failed, sum(rows_inserted)::BIGINT AS rows_inserted,
           list(duration_seconds ORDER BY duration_seconds) FILTER (micros IS NOT NULL) AS durations
    FROM {{run_durations}} GROUP BY ALL
)
SELECT * EXCLUDE (durations), durations[(len(durations) + 1) // 2] AS median_seconds,
       durations[(95 * len(durations) + 99) // 100] AS p95_seconds,
       median_seconds - lag(median_seconds) OVER (ORDER BY run_date) AS median_change
FROM days
