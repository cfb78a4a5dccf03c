WITH flagged AS (
    SELECT *, lag([open, high, low, close, volume]) OVER in_order
              IS DISTINCT FROM [open, high, low, close, volume] AS starts
    FROM raw_prices
    WINDOW in_order AS (PARTITION BY symbol, trade_date ORDER BY ingested_at, id)
), numbered AS (
    SELECT *, count(*) FILTER (starts)
              OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at, id) AS version_no
    FROM flagged
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, trade_date, version_no) AS deliveries FROM numbered
)
SELECT symbol, trade_date, version_no, open, high, low, close, volume, batch_id,
       ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY symbol, trade_date ORDER BY version_no) AS valid_to,
       deliveries
FROM counted
WHERE starts
