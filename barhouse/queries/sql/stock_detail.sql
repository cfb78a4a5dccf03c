SELECT call_id,
       CASE WHEN lookup IS NULL THEN 'invalid' WHEN stock_id IS NULL THEN 'not_found'
            ELSE 'found' END AS outcome,
       stock_id, symbol, company_name, sector, exchange, latest.* EXCLUDE (stock_id)
FROM {{symbol_calls}}
LEFT JOIN stocks USING (stock_id)
LEFT JOIN {{latest_metrics}} AS latest USING (stock_id)
WHERE route = 'detail'
