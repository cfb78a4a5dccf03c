SELECT * EXCLUDE (symbol) RENAME (trade_date AS latest_date)
FROM {{stock_metrics}}
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_id)
