SELECT stock_id, symbol, company_name, sector, latest_date AS trade_date, close, daily_return,
       moving_avg_7d, moving_avg_30d, volatility_7d, volume
FROM stocks JOIN {{latest_metrics}} USING (stock_id)
LEFT JOIN (SELECT stock_id, trade_date AS latest_date, volume FROM {{publishable_bars}})
     USING (stock_id, latest_date)
