WITH bars AS {{bar_returns}},
looked_up AS (
    SELECT watchlist_id, user_id, stock_id,
           arg_max(bars, trade_date) FILTER (trade_date <= make_timestamp(epoch_us(added_on))::DATE) AS base,
           arg_max(bars, trade_date) AS latest
    FROM watchlist LEFT JOIN bars USING (stock_id)
    GROUP BY watchlist_id, user_id, stock_id
)
SELECT watchlist_id, user_id, stock_id, base.trade_date AS base_date, base.close AS base_close,
       latest.trade_date AS latest_date, latest.close AS latest_close,
       CAST((sign(step) * ((2000000 * abs(step) + ticks) // (2 * ticks)))::DECIMAL(24, 0) * 0.0001
            AS DECIMAL(20, 4)) AS change_pct
FROM (SELECT *, base.close_ticks AS ticks, latest.close_ticks - ticks AS step FROM looked_up)
