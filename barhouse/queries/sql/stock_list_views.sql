WITH views AS (
    SELECT DISTINCT coalesce(trim(sector, ' '), '') AS sector_filter,
           coalesce(sort_by, 'symbol') AS sort_by, coalesce(sort_order, 'asc') AS sort_order
    FROM api_requests WHERE route = 'list'
), listed AS (
    SELECT * EXCLUDE (position),
           CASE sort_by WHEN 'symbol' THEN symbol WHEN 'company' THEN company_name
                        WHEN 'sector' THEN sector END AS word,
           CASE sort_by WHEN 'close' THEN close WHEN 'return' THEN daily_return END AS amount
    FROM views JOIN {{stock_list}} ON sector_filter = '' OR sector_filter = sector
    WHERE sort_by IN ('symbol', 'company', 'sector', 'close', 'return')
      AND sort_order IN ('asc', 'desc') AND length(sector_filter) <= 100
)
SELECT sector_filter, sort_by, sort_order,
       row_number() OVER (
           PARTITION BY sector_filter, sort_by, sort_order
           ORDER BY IF(sort_order = 'asc', word, NULL) NULLS LAST, word DESC NULLS LAST,
                    IF(sort_order = 'asc', amount, -amount) NULLS LAST, stock_id) AS position,
       stock_id, symbol, close, daily_return
FROM listed
