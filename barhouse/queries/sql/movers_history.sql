WITH ranked AS (
    SELECT trade_date, stock_id, symbol, close, daily_return,
           row_number() OVER (PARTITION BY trade_date ORDER BY daily_return DESC, stock_id) AS from_top,
           count(*) OVER (PARTITION BY trade_date) + 1 - from_top AS from_bottom
    FROM {{bar_returns}} WHERE daily_return IS NOT NULL
)
SELECT trade_date, 'gainer' AS side, from_top::INT AS position, stock_id, symbol, close, daily_return
FROM ranked WHERE from_top <= 5
UNION ALL
SELECT trade_date, 'loser', from_bottom::INT, stock_id, symbol, close, daily_return
FROM ranked WHERE from_bottom <= 5
