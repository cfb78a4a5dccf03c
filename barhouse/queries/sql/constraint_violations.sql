WITH price_rules AS (
    SELECT price_id, [
               IF(open + high + low + close IS NULL OR volume IS NULL, 'not_null', NULL),
               IF(high < low, 'high_low', NULL),
               IF(open <= 0 OR close <= 0, 'positive_price', NULL),
               IF(volume < 0, 'volume_not_negative', NULL),
               IF(count(*) OVER (PARTITION BY stock_id, trade_date) > 1, 'unique_key', NULL),
               IF(symbol IS NULL, 'known_stock', NULL)] AS rules
    FROM warehouse_prices LEFT JOIN stocks USING (stock_id)
)
SELECT 'warehouse_prices' AS table_name, price_id AS row_id, rule
FROM (SELECT price_id, unnest(rules) AS rule FROM price_rules) WHERE rule IS NOT NULL
UNION ALL
SELECT 'watchlist', watchlist_id, 'known_stock' FROM watchlist ANTI JOIN stocks USING (stock_id)
UNION ALL
SELECT 'ingestion_log', log_id, 'valid_status' FROM ingestion_log
WHERE status NOT IN ('RUNNING', 'SUCCESS', 'PARTIAL', 'FAILED')
UNION ALL
SELECT 'quality_log', check_id, 'valid_severity' FROM quality_log WHERE severity NOT IN ('ERROR', 'WARN')
