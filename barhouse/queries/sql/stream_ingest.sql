WITH downloaded AS (
    FROM {{downloaded_bars}}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY fetched_at DESC, download_id DESC, line_no DESC) = 1
), merged AS MATERIALIZED (
    FROM downloaded
    UNION ALL BY NAME
    FROM {{dedup_latest}} ANTI JOIN downloaded USING (symbol, trade_date)
)
SELECT bars.* EXCLUDE (symbol, ingested_at), batch_id, download_id
FROM (WITH raw_prices AS (FROM merged) FROM {{stage_bars}}) AS bars
JOIN merged USING (symbol, trade_date)
