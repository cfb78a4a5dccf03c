-- The last fetched version of each downloaded bar of an active stock, up to today.
SELECT symbol, trade_date, open, high, low, close, volume
FROM {{downloaded_bars}} JOIN stocks USING (symbol)
WHERE is_active AND trade_date <= DATE '2026-03-10'
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                           ORDER BY fetched_at DESC, download_id DESC, line_no DESC) = 1
