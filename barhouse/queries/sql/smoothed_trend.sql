WITH RECURSIVE bars AS MATERIALIZED (
    SELECT stock_id, trade_date, close::DOUBLE AS close,
           row_number() OVER (PARTITION BY stock_id ORDER BY trade_date) AS bar_no
    FROM {{stage_bars}}
), smoothed AS (
    SELECT stock_id, trade_date, bar_no, close AS ema_7, close AS ema_30, 1::DOUBLE AS trend_ratio,
           1::DOUBLE AS signal_line
    FROM bars WHERE bar_no = 1
    UNION ALL
    SELECT bars.stock_id, bars.trade_date, bars.bar_no, (2 * close + 6 * ema_7) / 8 AS fast,
           (2 * close + 29 * ema_30) / 31 AS slow, fast / slow, (2 * fast / slow + 6 * signal_line) / 8
    FROM smoothed JOIN bars ON bars.stock_id = smoothed.stock_id AND bars.bar_no = smoothed.bar_no + 1
)
SELECT * EXCLUDE (bar_no) FROM smoothed
