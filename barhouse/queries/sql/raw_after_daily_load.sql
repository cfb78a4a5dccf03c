-- What the daily run builds from: all raw versions and the loaded ones, or nothing if it FAILED.
WITH incoming AS (SELECT * FROM {{incoming_bars}}
                  WHERE trade_date >= DATE '2026-03-10' - IF(EXISTS (FROM raw_prices), 7, 365))
SELECT * FROM (FROM raw_prices UNION ALL BY NAME FROM {{incoming_as_raw}})
WHERE (SELECT count(DISTINCT symbol) FROM incoming) * 5
      >= (SELECT count(*) FROM stocks WHERE is_active) * 3
