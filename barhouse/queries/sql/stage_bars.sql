SELECT stock_id, symbol, trade_date, open, high, low, close, coalesce(volume, 0) AS volume,
       ingested_at
FROM {{dedup_latest}} JOIN stocks USING (symbol)
WHERE is_active AND open > 0 AND high > 0 AND low > 0 AND close > 0
  AND open BETWEEN low AND high AND close BETWEEN low AND high
  AND trade_date <= DATE '2026-03-10'
