SELECT side, position, trade_date, stock_id, symbol, company_name, sector, close, daily_return
FROM {{movers_history}} JOIN stocks USING (stock_id, symbol)
WHERE trade_date = (SELECT max(trade_date) FROM {{stage_bars}})
