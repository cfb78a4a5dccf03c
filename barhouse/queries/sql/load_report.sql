SELECT (SELECT count(*) FROM stocks) AS stock_rows, (SELECT count(*) FROM raw_prices) AS raw_rows,
       count(*) AS price_rows, (SELECT count(*) FROM {{stock_metrics}}) AS metric_rows,
       min(trade_date) || ' to ' || max(trade_date) AS date_range
FROM warehouse_prices
