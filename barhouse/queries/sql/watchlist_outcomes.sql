WITH calls AS (
    SELECT *, lag(route = 'watch_add')
              OVER (PARTITION BY user_id, stock_id ORDER BY requested_at, call_id) AS after_add
    FROM {{symbol_calls}} WHERE route IN ('watch_add', 'watch_remove')
), held AS (
    SELECT user_id, upper(symbol) AS lookup, list(stock_id) AS held_ids
    FROM watchlist JOIN stocks USING (stock_id) GROUP BY ALL
)
SELECT call_id, user_id, route, stock_id,
       CASE WHEN lookup IS NULL THEN 'invalid'
            WHEN stock_id IS NULL THEN IF(route = 'watch_add', 'unknown', 'not_found')
            WHEN route = 'watch_add'
                 THEN IF(coalesce(after_add, list_contains(held_ids, stock_id)), 'already_present', 'added')
            ELSE IF(coalesce(after_add, held_ids IS NOT NULL), 'removed', 'not_found') END AS outcome
FROM calls LEFT JOIN held USING (user_id, lookup)
