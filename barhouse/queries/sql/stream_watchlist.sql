WITH entries AS (
    SELECT stock_id, watchlist_id IS NOT NULL AS at_start, is_new IS NOT NULL AS at_end
    FROM watchlist FULL JOIN {{final_watchlist}} USING (user_id, stock_id)
)
SELECT stock_id, count(*) FILTER (at_start) AS followers_before, count(*) FILTER (at_end) AS followers,
       count(*) FILTER (at_end AND NOT at_start) AS gained,
       count(*) FILTER (at_start AND NOT at_end) AS lost
FROM stocks LEFT JOIN entries USING (stock_id)
GROUP BY ALL
