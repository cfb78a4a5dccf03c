WITH entries AS (SELECT *, count(*) OVER (PARTITION BY stock_id) AS followers FROM watchlist),
pairs AS (
    SELECT one.stock_id, other.stock_id AS other_stock_id, count(*) AS shared_users,
           count(*) / (one.followers + other.followers - count(*)) AS similarity
    FROM entries AS one JOIN entries AS other USING (user_id)
    WHERE one.stock_id <> other.stock_id
    GROUP BY one.stock_id, other.stock_id, one.followers, other.followers
    HAVING count(*) >= 2
)
SELECT stock_id,
       (row_number() OVER (PARTITION BY stock_id
                           ORDER BY similarity DESC, shared_users DESC, other_stock_id))::INT AS position,
       other_stock_id, shared_users, similarity
FROM pairs
QUALIFY position <= 5
