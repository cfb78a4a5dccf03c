WITH crossings AS (
    SELECT stock_id, trade_date, IF(moving_avg_7d > moving_avg_30d, 'up', 'down') AS direction, close,
           moving_avg_7d, moving_avg_30d
    FROM {{stock_metrics}}
    WHERE moving_avg_7d <> moving_avg_30d
    QUALIFY direction <> lag(direction) OVER (PARTITION BY stock_id ORDER BY trade_date)
)
SELECT *, (trade_date - lag(trade_date) OVER (PARTITION BY stock_id ORDER BY trade_date))::INT
          AS days_since_previous
FROM crossings
