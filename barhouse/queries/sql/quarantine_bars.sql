WITH checked AS (
    SELECT *, CASE WHEN stock_id IS NULL THEN 'unknown_symbol'
                   WHEN NOT is_active THEN 'inactive_stock'
                   WHEN open + high + low + close IS NULL THEN 'null_price'
                   WHEN least(open, high, low, close) <= 0 THEN 'non_positive_price'
                   WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high
                        THEN 'inconsistent_range'
                   WHEN trade_date > DATE '2026-03-10' THEN 'future_date' END AS reason,
           row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS age
    FROM raw_prices LEFT JOIN stocks USING (symbol)
)
SELECT symbol, trade_date, id, open, high, low, close, volume, batch_id, reason, hidden_good_id
FROM checked
LEFT JOIN (SELECT symbol, trade_date, arg_min(id, age) AS hidden_good_id
           FROM checked WHERE reason IS NULL GROUP BY ALL) USING (symbol, trade_date)
WHERE age = 1 AND reason IS NOT NULL
