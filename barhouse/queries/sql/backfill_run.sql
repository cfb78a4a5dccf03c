WITH wanted AS (
    SELECT DISTINCT symbol FROM stocks JOIN vendor_downloads USING (symbol)
    WHERE is_active AND run_mode = 'BACKFILL_RANGE'
), incoming AS (
    SELECT * FROM {{incoming_bars}} JOIN wanted USING (symbol)
    WHERE trade_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
), loaded AS MATERIALIZED (
    SELECT * FROM {{incoming_as_raw}}
    WHERE (SELECT count(DISTINCT symbol) FROM incoming) * 5 >= (SELECT count(*) FROM wanted) * 3
), earlier AS MATERIALIZED {{publishable_bars}},
reloaded AS (WITH raw_prices AS (FROM loaded) FROM {{publishable_bars}}),
changed AS (FROM reloaded EXCEPT FROM earlier)
SELECT changed.*, IF(earlier.close IS NULL, 'inserted', 'updated') AS change
FROM changed LEFT JOIN earlier USING (stock_id, trade_date)
UNION ALL
SELECT *, 'unchanged' FROM earlier ANTI JOIN changed USING (stock_id, trade_date)
