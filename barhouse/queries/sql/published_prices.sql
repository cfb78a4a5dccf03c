-- The price table after publishing, without the ids that new rows are free to get.
WITH bars AS {{publishable_bars}}, target AS (SELECT *, true AS existed FROM {{current_prices}})
SELECT bars.*, IF(existed, 'updated', 'inserted') AS action
FROM bars LEFT JOIN target USING (stock_id, trade_date)
UNION ALL
SELECT * EXCLUDE (existed), 'kept' FROM target ANTI JOIN bars USING (stock_id, trade_date)
