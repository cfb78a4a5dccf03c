WITH sums AS (
    SELECT coalesce(stocks.sector, 'Unclassified') AS sector, trade_date, count(*) AS stock_count,
           count(*) FILTER (daily_return > 0) AS advancers, count(*) FILTER (daily_return < 0) AS decliners,
           count(*) FILTER (close > moving_avg_30d) AS above_average,
           nullif(count(*) FILTER (abs(daily_return) <= 40), 0) AS n,
           (sum(daily_return) FILTER (abs(daily_return) <= 40) * 10000)::BIGINT AS total
    FROM {{stock_metrics}} JOIN stocks USING (stock_id)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (n, total),
       CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) * 0.0001 AS DECIMAL(10, 4)) AS avg_daily_return,
       100 * product(1 + coalesce(avg_daily_return, 0) / 100)
             OVER (PARTITION BY sector ORDER BY trade_date) AS sector_level
FROM sums
