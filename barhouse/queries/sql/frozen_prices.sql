WITH runs AS (
    SELECT *, max(trade_date) OVER (PARTITION BY stock_id) AS final_date,
           row_number() OVER (PARTITION BY stock_id ORDER BY trade_date)
           - row_number() OVER (PARTITION BY stock_id, close ORDER BY trade_date) AS run
    FROM {{stage_bars}}
)
SELECT stock_id, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bar_count,
       close, TRY_CAST(sum(volume) AS BIGINT) AS total_volume, last_date = final_date AS ongoing
FROM runs
GROUP BY stock_id, close, run, final_date
HAVING count(*) >= 5
