WITH accepted AS (
    SELECT * FROM {{resolve_windows}} JOIN {{resolve_symbols}} USING (request_id)
    WHERE error IS NULL AND outcome <> 'unknown'
), landed AS (
    SELECT DISTINCT symbol, trade_date FROM raw_prices JOIN stocks USING (symbol) WHERE is_active
), sliced AS (
    SELECT request_id, symbol, trade_date
    FROM accepted JOIN landed ON trade_date >= start_date AND trade_date < end_exclusive
    WHERE outcome = 'all' OR list_contains(symbols, symbol)
)
SELECT request_id, mode, count(symbol) AS bar_count, count(DISTINCT symbol) AS symbols_found,
       min(trade_date) AS first_bar, max(trade_date) AS last_bar
FROM accepted LEFT JOIN sliced USING (request_id)
GROUP BY ALL
