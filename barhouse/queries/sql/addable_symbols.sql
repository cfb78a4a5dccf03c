WITH addable AS (
    SELECT user_id, symbol, place - row_number() OVER (PARTITION BY user_id ORDER BY place) AS run
    FROM (SELECT stock_id, symbol, place, unnest((SELECT list(DISTINCT user_id) FROM watchlist)) AS user_id
          FROM (SELECT *, row_number() OVER (ORDER BY symbol) AS place FROM stocks WHERE is_active))
    ANTI JOIN watchlist USING (user_id, stock_id)
)
SELECT user_id, min(symbol) AS first_symbol, max(symbol) AS last_symbol, count(*) AS symbol_count
FROM addable GROUP BY user_id, run
