SELECT stock_id, row_number() OVER (ORDER BY symbol) AS position,
       * EXCLUDE (stock_id, is_active, created_at)
FROM stocks LEFT JOIN {{latest_metrics}} USING (stock_id)
WHERE is_active
