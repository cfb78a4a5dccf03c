WITH runs AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2026-03-11 00:00:00+00') - epoch_us(run_started_at) AS micros
    FROM ingestion_log
)
SELECT log_id, batch_id, run_started_at, micros // 3600000000 AS hours_open,
       (SELECT count(*) FROM raw_prices WHERE batch_id = runs.batch_id) AS rows_landed,
       (SELECT count(*) FROM {{dedup_latest}} WHERE batch_id = runs.batch_id) AS rows_current
FROM runs
WHERE status = 'RUNNING' AND micros > 24 * 3600000000
