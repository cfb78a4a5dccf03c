WITH closes AS (
    SELECT stock_id, trade_date, first(close ORDER BY ingested_at, id) AS first_close,
           last(close ORDER BY ingested_at, id) AS latest_close, max(ingested_at) AS corrected_at
    FROM raw_prices JOIN stocks USING (symbol)
    WHERE is_active AND close > 0
    GROUP BY ALL
), revisions AS (
    SELECT *, (first_close::DECIMAL(24, 4) * 10000)::HUGEINT AS ticks,
           (latest_close::DECIMAL(24, 4) * 10000)::HUGEINT - ticks AS step
    FROM closes
)
SELECT stock_id, trade_date, first_close, latest_close,
       CAST((sign(step) * ((2000000 * abs(step) + ticks) // (2 * ticks)))::DECIMAL(24, 0) * 0.0001
            AS DECIMAL(20, 4)) AS revision_pct,
       corrected_at, (SELECT count(*) FROM watchlist WHERE stock_id = revisions.stock_id) AS watchers
FROM revisions
WHERE abs(step) * 100 > ticks
