WITH returns AS (
    SELECT stock_id, symbol, trade_date, daily_return::DOUBLE AS y FROM {{bar_returns}}
    WHERE abs(daily_return) <= 40
)
SELECT stock_id, count(*) AS pair_count, IF(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       IF(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       IF(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM returns JOIN (SELECT trade_date, y AS x FROM returns WHERE symbol = '^ORVEXA') USING (trade_date)
WHERE symbol <> '^ORVEXA'
GROUP BY stock_id
HAVING count(*) >= 30
