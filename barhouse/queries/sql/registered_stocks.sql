-- The stock table after registering the listings, without the ids that new rows are free to get.
SELECT symbol, company_name, sector, exchange, is_active, false AS is_new FROM stocks
UNION ALL
SELECT symbol, company_name, sector, exchange, true, true
FROM listings ANTI JOIN stocks USING (symbol)
WHERE length(symbol) <= 20 AND length(company_name) <= 150
  AND coalesce(length(sector), 0) <= 100 AND coalesce(length(exchange), 0) <= 50
QUALIFY listing_id = min(listing_id) OVER (PARTITION BY symbol)
