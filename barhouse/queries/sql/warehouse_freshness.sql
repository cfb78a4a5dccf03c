SELECT as_of, latest_trade_date, (as_of - latest_trade_date)::INT AS days_behind, stocks_covered,
       total_price_rows, coalesce(days_behind > 3, true) AS is_stale
FROM (SELECT unnest([DATE '2026-03-10', DATE '2026-03-13', DATE '2026-03-14']) AS as_of,
             max(trade_date) AS latest_trade_date, count(DISTINCT stock_id) AS stocks_covered,
             count(*) AS total_price_rows
      FROM {{stage_bars}})
