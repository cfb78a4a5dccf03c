WITH signals AS (
    SELECT stock_id, trade_date,
        coalesce(lag(moving_avg_7d > moving_avg_30d) OVER history, false) AS held,
        CASE WHEN abs(daily_return) <= 40 THEN 1 + daily_return::DOUBLE / 100 ELSE 1 END AS factor
    FROM {{stock_metrics}}
    WINDOW history AS (PARTITION BY stock_id ORDER BY trade_date)
), valued AS (
    SELECT *, held AND NOT lag(held) OVER history AS buys,
        100 * product(if(held, factor, 1)) OVER history AS worth
    FROM signals
    WINDOW history AS (PARTITION BY stock_id ORDER BY trade_date)
)
SELECT stock_id, count(*) AS bar_count, count(*) FILTER (held) AS held_bars, count(*) FILTER (buys) AS trades,
    100 * product(factor) AS hold_value, max_by(worth, trade_date) AS signal_value,
    min(worth / peak) AS lowest_to_peak
FROM (SELECT *, max(worth) OVER (PARTITION BY stock_id ORDER BY trade_date) AS peak FROM valued)
GROUP BY stock_id
