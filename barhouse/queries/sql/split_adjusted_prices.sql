WITH ratios AS (
    SELECT *, greatest(close_ticks, previous_ticks) AS larger, least(close_ticks, previous_ticks) AS smaller,
           (2 * larger + smaller) // (2 * smaller) AS k
    FROM {{bar_returns}}
), factors AS (
    SELECT stock_id, trade_date, close,
           CASE WHEN k BETWEEN 2 AND 20 AND 10 * larger BETWEEN 9 * k * smaller AND 11 * k * smaller
                THEN IF(step < 0, 1 / k, k) ELSE 1 END AS split_factor
    FROM ratios
)
SELECT *, close * coalesce(product(split_factor) OVER (
              PARTITION BY stock_id ORDER BY trade_date
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjusted_close
FROM factors
