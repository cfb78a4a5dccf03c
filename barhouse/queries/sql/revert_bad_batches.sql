WITH bad AS (SELECT batch_id FROM ingestion_log WHERE status IN ('FAILED', 'RUNNING')),
good AS (
    FROM raw_prices ANTI JOIN bad USING (batch_id)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) = 1
)
SELECT symbol, trade_date, removed.id AS removed_id, removed.batch_id AS removed_batch_id,
       IF(good.id IS NULL, 'deleted', 'restored') AS outcome, good.id AS restored_id,
       good.open, good.high, good.low, good.close, good.volume
FROM (FROM {{dedup_latest}} SEMI JOIN bad USING (batch_id)) AS removed
LEFT JOIN good USING (symbol, trade_date)
