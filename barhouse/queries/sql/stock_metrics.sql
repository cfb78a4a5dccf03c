WITH sums AS (
    SELECT *,
           count(*) OVER last_7 AS n7, sum(close_ticks) OVER last_7 AS closes7,
           count(*) OVER last_30 AS n30, sum(close_ticks) OVER last_30 AS closes30,
           sum(volume) OVER last_7 AS volumes,
           count(return_ticks) OVER last_7 AS n, sum(return_ticks) OVER last_7 AS total,
           sum(return_ticks * return_ticks) OVER last_7 AS squares
    FROM {{bar_returns}}
    WINDOW last_7 AS (PARTITION BY stock_id ORDER BY trade_date ROWS 6 PRECEDING),
           last_30 AS (PARTITION BY stock_id ORDER BY trade_date ROWS 29 PRECEDING)
), deviations AS (
    SELECT *, CASE WHEN n > 1 THEN sqrt((n * squares - total * total) / (n * (n - 1))) END AS deviation
    FROM sums
)
SELECT stock_id, symbol, trade_date, close, daily_return,
       CAST(((2 * closes7 + n7) // (2 * n7))::BIGINT * 0.0001 AS DECIMAL(14, 4)) AS moving_avg_7d,
       CAST(((2 * closes30 + n30) // (2 * n30))::BIGINT * 0.0001 AS DECIMAL(14, 4)) AS moving_avg_30d,
       CAST(floor(deviation + 0.5)::BIGINT * 0.0001 AS DECIMAL(10, 4)) AS volatility_7d,
       CAST(sign(volumes) * ((2 * abs(volumes) + n7) // (2 * n7)) AS BIGINT) AS volume_avg_7d
FROM deviations
