WITH returns AS (
    SELECT stock_id, trade_date, daily_return::DOUBLE AS value FROM {{bar_returns}}
    WHERE abs(daily_return) <= 40
)
SELECT one.stock_id, other.stock_id AS other_stock_id, count(*) AS common_days,
       corr(one.value, other.value) AS correlation
FROM returns AS one JOIN returns AS other USING (trade_date)
WHERE one.stock_id < other.stock_id
GROUP BY ALL
HAVING common_days >= 200 AND correlation >= 0.75 AND NOT isnan(correlation)
