SELECT symbol, trade_date, open, high, low, close, volume, download_id,
       count(*) OVER (PARTITION BY symbol, trade_date) AS deliveries
FROM {{downloaded_bars}}
WHERE trade_date >= start_date AND trade_date < end_date
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                           ORDER BY fetched_at DESC, download_id DESC, line_no DESC) = 1
