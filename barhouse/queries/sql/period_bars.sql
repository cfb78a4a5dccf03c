SELECT stock_id, grain, date_trunc(grain, trade_date)::DATE AS period_start,
       arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trade_date) AS close, TRY_CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {{stage_bars}})
GROUP BY ALL
