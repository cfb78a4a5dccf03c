-- The raw table after the daily load, without the batch id that the load makes up.
WITH incoming AS (SELECT * FROM {{incoming_bars}}
                  WHERE trade_date >= DATE '2026-03-10' - IF(EXISTS (FROM raw_prices), 7, 365)),
     stored AS (SELECT * EXCLUDE (id, ingested_at, batch_id, versions) FROM {{dedup_latest}})
SELECT incoming.*, coalesce(stored.source, 'quote_api') AS source,
       IF(stored.source IS NULL, 'inserted', 'updated') AS action
FROM incoming LEFT JOIN stored USING (symbol, trade_date)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (symbol, trade_date)
