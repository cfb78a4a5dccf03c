-- The entries after all requests, without the ids that new rows are free to get.
WITH calls AS {{symbol_calls}},
entries AS (
    SELECT user_id, stock_id, added_on, upper(symbol) AS lookup, NULL AS call_id
    FROM watchlist LEFT JOIN stocks USING (stock_id)
    UNION ALL
    SELECT user_id, stock_id, requested_at, lookup, call_id
    FROM calls WHERE call_id IN (SELECT call_id FROM {{watchlist_outcomes}} WHERE outcome = 'added')
)
SELECT user_id, stock_id, added_on, call_id IS NOT NULL AS is_new
FROM entries
WHERE NOT EXISTS (
    FROM calls
    WHERE route = 'watch_remove' AND calls.user_id = entries.user_id AND calls.lookup = entries.lookup
      AND (entries.call_id IS NULL OR (requested_at, calls.call_id) > (added_on, entries.call_id))
)
