SELECT lookup AS symbol, days AS history_days,
       row_number() OVER (PARTITION BY lookup, days ORDER BY trade_date, stock_id) AS position,
       metrics.* EXCLUDE (symbol)
FROM (SELECT DISTINCT lookup, coalesce(history_days, 90) AS days FROM {{symbol_calls}}
      WHERE route = 'history' AND days BETWEEN 1 AND 3650)
JOIN {{stock_metrics}} AS metrics
     ON upper(metrics.symbol) = lookup AND DATE '2026-03-10' - trade_date <= days
