WITH loaded AS MATERIALIZED {{raw_after_daily_load}}
SELECT * FROM (WITH raw_prices AS (FROM loaded) SELECT * EXCLUDE (symbol) FROM {{stock_metrics}})
