-- Clean bars with close and return in ten-thousandths, which keeps all rounding exact.
WITH lagged AS (
    SELECT *, CAST(CAST(close AS DECIMAL(24, 4)) * 10000 AS HUGEINT) AS close_ticks,
           lag(close_ticks) OVER (PARTITION BY stock_id ORDER BY trade_date) AS previous_ticks
    FROM {{stage_bars}}
), changed AS (
    SELECT *, close_ticks - previous_ticks AS step,
           sign(step) * ((2000000 * abs(step) + previous_ticks) // (2 * previous_ticks)) AS change
    FROM lagged
)
SELECT *, CASE WHEN change < 10000000000 THEN change END AS return_ticks,
       CAST(CAST(return_ticks AS BIGINT) * 0.0001 AS DECIMAL(10, 4)) AS daily_return
FROM changed
