SELECT symbol, trade_date, id, open, high, low, close, volume, source, ingested_at, batch_id,
       count(*) OVER (PARTITION BY symbol, trade_date) AS versions
FROM raw_prices
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) = 1
