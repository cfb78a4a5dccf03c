WITH loaded AS MATERIALIZED {{raw_after_daily_load}}
SELECT * FROM (
    WITH raw_prices AS (FROM loaded)
    SELECT stock_id, trade_date, open, high, low, volume, metrics.* EXCLUDE (stock_id, symbol, trade_date)
    FROM {{stock_metrics}} AS metrics
    LEFT JOIN (FROM {{stage_bars}} WHERE volume >= 0) USING (stock_id, trade_date)
)
