WITH symbols AS (
    SELECT batch_id, symbol, min(download_id) AS place, count(DISTINCT trade_date) AS bars
    FROM vendor_downloads LEFT JOIN {{normalise_downloads}} USING (download_id, batch_id, symbol)
    GROUP BY ALL
), windows AS (
    SELECT batch_id,
           arg_min(concat('window ', run_mode, ' ', start_date, ' -> ', end_date - 1, '; '),
                   download_id) AS opening
    FROM vendor_downloads GROUP BY ALL
)
SELECT batch_id, count(*) AS symbols_total, count(*) FILTER (bars > 0) AS symbols_ok,
       count(*) FILTER (bars = 0) AS symbols_failed, sum(bars)::BIGINT AS rows_inserted,
       CASE WHEN symbols_failed = 0 THEN 'SUCCESS'
            WHEN symbols_failed * 5 > symbols_total * 2 THEN 'FAILED' ELSE 'PARTIAL' END AS status,
       left(opening || coalesce(
                'failed symbols: ' || string_agg(symbol, ', ' ORDER BY place) FILTER (bars = 0),
                'all symbols ok'), 2000) AS message
FROM symbols JOIN windows USING (batch_id)
GROUP BY batch_id, opening
