SELECT needle, stock_id, symbol, company_name
FROM (SELECT DISTINCT lower(trim(coalesce(search_text, ''), ' ')) AS needle
      FROM api_requests WHERE route = 'search')
JOIN stocks ON contains(lower(symbol), needle) OR contains(lower(company_name), needle)
WHERE is_active
