-- Each distinct call with its valid upper-cased symbol and the first stock that matches it.
SELECT *
FROM (SELECT DISTINCT call_id, user_id, requested_at, route, history_days,
             CASE WHEN length(trim(symbol, ' ')) BETWEEN 1 AND 20
                  THEN upper(trim(symbol, ' ')) END AS lookup
      FROM api_requests)
LEFT JOIN (SELECT upper(symbol) AS lookup, min(stock_id) AS stock_id FROM stocks GROUP BY ALL)
     USING (lookup)
