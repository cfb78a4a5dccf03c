SELECT stock_id, symbol, latest_raw_date, latest_clean_date,
       (DATE '2026-03-10' - latest_clean_date)::INT AS days_behind,
       coalesce(days_behind > 3, true) AS is_stale
FROM stocks
LEFT JOIN (SELECT symbol, max(trade_date) AS latest_raw_date FROM raw_prices GROUP BY ALL) USING (symbol)
LEFT JOIN (SELECT symbol, max(trade_date) AS latest_clean_date FROM {{stage_bars}} GROUP BY ALL)
     USING (symbol)
WHERE is_active
