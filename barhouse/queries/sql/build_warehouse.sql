WITH early AS MATERIALIZED (FROM raw_prices WHERE ingested_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'),
     first_build AS (WITH raw_prices AS (FROM early) FROM {{stock_metrics}}),
     second_build AS {{stock_metrics}}
SELECT * EXCLUDE (symbol), 2 AS last_build FROM second_build
UNION ALL
SELECT * EXCLUDE (symbol), 1 FROM first_build ANTI JOIN second_build USING (stock_id, trade_date)
