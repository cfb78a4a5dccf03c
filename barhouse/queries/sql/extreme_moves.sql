WITH neighbours AS (
    SELECT stock_id, trade_date, symbol, close, daily_return,
           lag(trade_date) OVER in_order AS previous_date, lag(close) OVER in_order AS previous_close,
           lead(close) OVER in_order AS next_close
    FROM {{bar_returns}}
    WINDOW in_order AS (PARTITION BY stock_id ORDER BY trade_date)
)
SELECT neighbours.*, batch_id,
       CASE WHEN next_close IS NULL THEN 'latest'
            WHEN abs(next_close - previous_close) <= previous_close * 0.4 THEN 'spike'
            ELSE 'lasting' END AS kind
FROM neighbours JOIN {{dedup_latest}} USING (symbol, trade_date)
WHERE abs(daily_return) > 40
