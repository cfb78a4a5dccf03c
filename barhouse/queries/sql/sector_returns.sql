SELECT coalesce(stocks.sector, 'Unclassified') AS sector, trade_date, daily_return
FROM {{bar_returns}} JOIN stocks USING (stock_id)
WHERE daily_return IS NOT NULL
