WITH sums AS (
    SELECT coalesce(stocks.sector, 'Unclassified') AS sector, count(*) AS stock_count,
           nullif(count(daily_return), 0) AS n, (sum(daily_return) * 10000)::BIGINT AS total
    FROM stocks JOIN {{latest_metrics}} USING (stock_id)
    GROUP BY 1
), means AS (
    SELECT *, CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) * 0.0001 AS DECIMAL(10, 4)) AS mean
    FROM sums
)
SELECT sector, (row_number() OVER (ORDER BY mean DESC NULLS LAST, sector))::INT AS position,
       stock_count, mean AS avg_daily_return
FROM means
