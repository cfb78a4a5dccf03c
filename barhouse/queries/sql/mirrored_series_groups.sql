WITH RECURSIVE bars AS MATERIALIZED (FROM {{stage_bars}} WHERE volume > 0),
links AS MATERIALIZED (
    SELECT one.stock_id, one.symbol, other.stock_id AS linked_id
    FROM bars AS one JOIN bars AS other USING (trade_date, open, high, low, close, volume)
    WHERE one.stock_id <> other.stock_id
    GROUP BY ALL HAVING count(*) >= 5
), reached AS (
    SELECT stock_id, stock_id AS member FROM links
    UNION
    SELECT reached.stock_id, linked_id FROM reached JOIN links ON links.stock_id = member
)
SELECT stock_id, symbol, group_id, group_size, count(*) AS direct_links
FROM links
JOIN (SELECT stock_id, min(member) AS group_id, count(DISTINCT member) AS group_size
      FROM reached GROUP BY ALL) USING (stock_id)
GROUP BY ALL
