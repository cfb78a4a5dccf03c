WITH metrics AS {{stock_metrics}},
results (test, table_name, column_name, failures) AS (
    SELECT 'not_null', 'raw_prices', 'symbol', count(*) - count(symbol) FROM raw_prices
    UNION ALL SELECT 'not_null', 'raw_prices', 'trade_date', count(*) - count(trade_date) FROM raw_prices
    UNION ALL SELECT 'not_null', 'stocks', 'stock_id', count(*) - count(stock_id) FROM stocks
    UNION ALL SELECT 'not_null', 'stocks', 'symbol', count(*) - count(symbol) FROM stocks
    UNION ALL SELECT 'not_null', 'warehouse_prices', 'stock_id', count(*) - count(stock_id)
              FROM warehouse_prices
    UNION ALL SELECT 'not_null', 'warehouse_prices', 'trade_date', count(*) - count(trade_date)
              FROM warehouse_prices
    UNION ALL SELECT 'not_null', 'warehouse_prices', 'close', count(*) - count(close)
              FROM warehouse_prices
    UNION ALL SELECT 'not_null', 'stock_metrics', 'stock_id', count(*) - count(stock_id) FROM metrics
    UNION ALL SELECT 'not_null', 'stock_metrics', 'trade_date', count(*) - count(trade_date) FROM metrics
    UNION ALL SELECT 'not_null', 'stock_metrics', 'moving_avg_7d', count(*) - count(moving_avg_7d)
              FROM metrics
    UNION ALL SELECT 'unique', 'stocks', 'stock_id', count(*) FILTER (copies > 1)
              FROM (SELECT count(stock_id) AS copies FROM stocks GROUP BY stock_id)
    UNION ALL SELECT 'unique', 'stocks', 'symbol', count(*) FILTER (copies > 1)
              FROM (SELECT count(symbol) AS copies FROM stocks GROUP BY symbol)
    UNION ALL SELECT 'unique_combination', 'stock_metrics', 'stock_id,trade_date',
                     count(*) FILTER (copies > 1)
              FROM (SELECT count(*) AS copies FROM metrics GROUP BY stock_id, trade_date)
    UNION ALL SELECT 'relationships', 'warehouse_prices', 'stock_id', count(stock_id)
              FROM warehouse_prices ANTI JOIN stocks USING (stock_id)
)
SELECT *, failures = 0 AS passed FROM results
