WITH early AS MATERIALIZED (FROM raw_prices WHERE ingested_at < TIMESTAMPTZ '2026-03-03 00:00:00+00'),
stored AS (WITH raw_prices AS (FROM early) FROM {{stock_metrics}}),
rebuilt AS {{stock_metrics}},
changed AS (FROM rebuilt EXCEPT FROM stored),
differences AS (
    SELECT IF(stored.close IS NULL, 'inserted', 'updated') AS change, changed.*
    FROM changed LEFT JOIN stored USING (stock_id, trade_date)
    UNION ALL
    SELECT 'stale', * FROM stored ANTI JOIN rebuilt USING (stock_id, trade_date)
)
SELECT stock_id, trade_date, * EXCLUDE (stock_id, trade_date, symbol) FROM differences
