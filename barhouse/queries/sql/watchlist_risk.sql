WITH day_sums AS (
    SELECT user_id, trade_date, sum(return_ticks)::BIGINT AS total, count(*) AS n
    FROM watchlist JOIN {{bar_returns}} USING (stock_id)
    WHERE return_ticks IS NOT NULL AND trade_date > make_timestamp(epoch_us(added_on))::DATE
    GROUP BY ALL
), user_sums AS (
    SELECT user_id, count(*) AS n, sum(ticks)::BIGINT AS total, stddev_samp(ticks) AS deviation,
           min(ticks) AS worst, first(trade_date ORDER BY ticks, trade_date) AS worst_date
    FROM (SELECT *, sign(total) * ((2 * abs(total) + n) // (2 * n)) AS ticks FROM day_sums)
    GROUP BY ALL
)
SELECT user_id, n AS return_days,
       CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) * 0.0001 AS DECIMAL(10, 4)) AS mean_return,
       deviation / 10000 AS volatility, CAST(worst * 0.0001 AS DECIMAL(10, 4)) AS worst_return, worst_date
FROM user_sums
