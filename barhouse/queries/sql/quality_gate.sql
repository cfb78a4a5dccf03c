WITH metrics AS {{stock_metrics}},
counts (check_name, failed_records) AS (
    SELECT 'warehouse_not_empty', (count(*) = 0)::BIGINT FROM warehouse_prices
    UNION ALL SELECT 'metrics_not_empty', (count(*) = 0)::BIGINT FROM metrics
    UNION ALL SELECT 'no_duplicate_prices', count(*) FILTER (copies > 1)
              FROM (SELECT count(*) AS copies FROM warehouse_prices GROUP BY stock_id, trade_date)
    UNION ALL SELECT 'no_null_close', count(*) - count(close) FROM warehouse_prices
    UNION ALL SELECT 'prices_positive', count(*) FILTER (least(open, high, low, close) <= 0)
              FROM warehouse_prices
    UNION ALL SELECT 'high_low_consistent', count(*) FROM warehouse_prices
              WHERE high < low OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high
    UNION ALL SELECT 'no_future_dates', count(*) FILTER (trade_date > DATE '2026-03-10')
              FROM warehouse_prices
    UNION ALL SELECT 'orphan_prices', count(*) FROM warehouse_prices ANTI JOIN stocks USING (stock_id)
    UNION ALL SELECT 'extreme_daily_move', count(*) FILTER (abs(daily_return) > 40) FROM metrics
    UNION ALL SELECT 'data_freshness', IF(max(trade_date) < DATE '2026-03-05', 1, 0)
              FROM warehouse_prices
), results AS (
    SELECT check_name,
           IF(check_name IN ('metrics_not_empty', 'extreme_daily_move'),
              'warehouse.stock_metrics', 'warehouse.daily_prices') AS check_target,
           IF(check_name IN ('extreme_daily_move', 'data_freshness'), 'WARN', 'ERROR') AS severity,
           failed_records, failed_records = 0 AS passed
    FROM counts
)
SELECT *,
       (SELECT batch_id FROM ingestion_log ORDER BY run_started_at DESC, log_id DESC LIMIT 1) AS batch_id,
       bool_and(passed OR severity = 'WARN') OVER () AS gate_passed
FROM results
