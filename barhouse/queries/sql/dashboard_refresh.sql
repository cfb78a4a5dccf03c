SELECT 'stocks' AS section, position, symbol AS label, close AS value, latest_date AS as_of
FROM {{stock_list}}
UNION ALL
SELECT side, position, symbol, daily_return, trade_date FROM {{top_movers}}
UNION ALL
SELECT 'sectors', position, sector, avg_daily_return, NULL FROM {{sector_summary}}
UNION ALL
SELECT 'freshness', 1, IF(is_stale, 'stale', 'fresh'), days_behind, latest_trade_date
FROM {{warehouse_freshness}} WHERE as_of = DATE '2026-03-10'
