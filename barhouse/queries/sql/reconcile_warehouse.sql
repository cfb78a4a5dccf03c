WITH compared AS (
    SELECT stock_id, trade_date, c.close AS clean_close, p.close AS published_close,
           CASE WHEN existed IS NULL THEN 'unpublished' WHEN c.close IS NULL THEN 'stale'
                ELSE 'changed' END AS finding,
           concat_ws(',', IF(c.open IS DISTINCT FROM p.open, 'open', NULL),
                     IF(c.high IS DISTINCT FROM p.high, 'high', NULL),
                     IF(c.low IS DISTINCT FROM p.low, 'low', NULL),
                     IF(c.close IS DISTINCT FROM p.close, 'close', NULL),
                     IF(c.volume IS DISTINCT FROM p.volume, 'volume', NULL)) AS fields
    FROM {{stage_bars}} AS c
    FULL JOIN (SELECT *, true AS existed FROM {{current_prices}}) AS p USING (stock_id, trade_date)
)
SELECT stock_id, trade_date, finding, IF(finding = 'changed', fields, NULL) AS differing,
       clean_close, published_close
FROM compared
WHERE finding <> 'changed' OR fields <> ''
