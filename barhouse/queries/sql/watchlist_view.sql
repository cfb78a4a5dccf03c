SELECT watchlist_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY added_on DESC, watchlist_id DESC) AS position,
       added_on, stock_id, symbol, company_name, sector, latest.* EXCLUDE (stock_id, volume_avg_7d)
FROM watchlist JOIN stocks USING (stock_id)
LEFT JOIN {{latest_metrics}} AS latest USING (stock_id)
