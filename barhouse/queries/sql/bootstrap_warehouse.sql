WITH incoming AS MATERIALIZED (FROM {{incoming_bars}} WHERE trade_date >= DATE '2025-03-10'),
graded AS (
    SELECT *, CASE WHEN symbols_ok = 0 OR symbols_failed * 3 > symbols_ok * 2 THEN 'FAILED'
                   WHEN symbols_failed = 0 THEN 'SUCCESS' ELSE 'PARTIAL' END AS status
    FROM (SELECT count(bars) AS symbols_ok, count(*) - count(bars) AS symbols_failed
          FROM stocks LEFT JOIN (SELECT symbol, count(*) AS bars FROM incoming GROUP BY ALL) USING (symbol)
          WHERE is_active)
), raw_prices AS (FROM {{incoming_as_raw}} WHERE (SELECT status FROM graded) <> 'FAILED'),
warehouse_prices AS {{publishable_bars}},
gate AS (FROM {{quality_gate}} WHERE (SELECT status FROM graded) <> 'FAILED')
SELECT 'BACKFILL' AS mode, status, symbols_ok, symbols_failed,
       (SELECT count(*) FROM stocks) AS stock_rows,
       (SELECT count(*) FROM incoming) AS raw_rows,
       (SELECT count(*) FROM warehouse_prices) AS price_rows,
       (SELECT count(*) FROM {{stage_bars}}) AS metric_rows,
       (SELECT min(trade_date) || ' to ' || max(trade_date) FROM warehouse_prices) AS date_range,
       (SELECT sum(passed::INT)::INT FROM gate) AS checks_passed,
       (SELECT sum((severity = 'WARN' AND NOT passed)::INT)::INT FROM gate) AS warnings
FROM graded
