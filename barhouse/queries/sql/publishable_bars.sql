SELECT * EXCLUDE (symbol, ingested_at) FROM {{stage_bars}} WHERE volume >= 0
