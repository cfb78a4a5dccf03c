WITH fates AS (
    SELECT raw_prices.batch_id, raw_prices.trade_date,
           CASE WHEN newest.id IS NULL THEN 'superseded' WHEN stock_id IS NULL THEN 'rejected'
                ELSE 'clean' END AS fate
    FROM raw_prices
    LEFT JOIN {{stage_bars}} USING (symbol, trade_date)
    LEFT JOIN {{dedup_latest}} AS newest USING (id)
)
SELECT batch_id, status, rows_inserted AS rows_logged, count(fate) AS rows_landed,
       count(*) FILTER (fate = 'superseded') AS rows_superseded,
       count(*) FILTER (fate = 'clean') AS rows_clean,
       count(*) FILTER (fate = 'rejected') AS rows_rejected,
       min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM ingestion_log FULL JOIN fates USING (batch_id)
GROUP BY ALL
