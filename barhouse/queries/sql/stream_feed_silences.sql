SELECT symbol, ingested_at AS silent_from,
       lead(ingested_at) OVER (PARTITION BY symbol ORDER BY ingested_at) AS resumed_at
FROM (SELECT DISTINCT symbol, ingested_at FROM raw_prices)
QUALIFY epoch_us(coalesce(resumed_at, max(ingested_at) OVER ())) - epoch_us(ingested_at)
        > 120 * 3600000000
