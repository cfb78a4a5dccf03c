WITH bars AS (
    SELECT stock_id, symbol, trade_date AS until,
           lag(trade_date) OVER (PARTITION BY stock_id ORDER BY trade_date) AS since
    FROM {{stage_bars}}
)
SELECT stock_id, symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
       count(*) AS missing_days, count(id) AS rejected_days
FROM bars
JOIN (SELECT DISTINCT until AS trade_date FROM bars) ON trade_date > since AND trade_date < until
LEFT JOIN {{dedup_latest}} USING (symbol, trade_date)
GROUP BY stock_id, symbol, until
