SELECT * EXCLUDE (price_id, loaded_at) FROM warehouse_prices
QUALIFY row_number() OVER (PARTITION BY stock_id, trade_date
                           ORDER BY loaded_at DESC, price_id DESC) = 1
