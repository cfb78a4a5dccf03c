WITH peaks AS (
    SELECT *, max(close_ticks) OVER (PARTITION BY stock_id, range_days ORDER BY trade_date) AS peak
    FROM (SELECT *, unnest([30, 90, 180, 365]) AS range_days FROM {{bar_returns}})
    WHERE trade_date >= DATE '2026-03-10' - range_days
), ranges AS (
    SELECT stock_id, range_days, count(*) AS bar_count, max(high) AS range_high, min(low) AS range_low,
           arg_min(close_ticks, trade_date) AS ticks, arg_max(close_ticks, trade_date) - ticks AS gain,
           max((2000000 * (peak - close_ticks) + peak) // (2 * peak))::BIGINT AS fall
    FROM peaks GROUP BY stock_id, range_days
)
SELECT * EXCLUDE (ticks, gain, fall),
       CAST((sign(gain) * ((2000000 * abs(gain) + ticks) // (2 * ticks)))::DECIMAL(24, 0) * 0.0001
            AS DECIMAL(20, 4)) AS change_pct,
       CAST(fall * 0.0001 AS DECIMAL(10, 4)) AS max_drawdown_pct
FROM ranges
