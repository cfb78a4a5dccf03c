SELECT * EXCLUDE (symbol) FROM {{stock_metrics}}
