WITH calls AS (
    SELECT DISTINCT call_id, user_id, requested_at, stock_id
    FROM {{stock_detail}} JOIN api_requests USING (call_id)
    WHERE outcome = 'found'
), known AS (
    SELECT call_id, trade_date, open, high, low, close
    FROM calls JOIN stocks USING (stock_id) JOIN raw_prices USING (symbol)
    WHERE is_active AND ingested_at <= requested_at AND trade_date <= (requested_at AT TIME ZONE 'UTC')::DATE
    QUALIFY row_number() OVER (PARTITION BY call_id, trade_date ORDER BY ingested_at DESC, id DESC) = 1
), histories AS (
    SELECT call_id, max(trade_date) AS seen_date, max_by(close, trade_date) AS seen_close,
           list((close::DECIMAL(30, 4) * 10000)::HUGEINT ORDER BY trade_date DESC) AS ticks,
           least(count(*), 7) AS n7, least(count(*), 30) AS n30
    FROM known
    WHERE low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
    GROUP BY call_id
), rounded AS (
    SELECT *, ticks[1] - ticks[2] AS move,
           sign(move) * ((2000000 * abs(move) + ticks[2]) // (2 * ticks[2])) AS return_ticks,
           (2 * list_sum(ticks[:7]) + n7) // (2 * n7) AS mean7,
           (2 * list_sum(ticks[:30]) + n30) // (2 * n30) AS mean30
    FROM histories
)
SELECT call_id, user_id, requested_at, calls.stock_id, seen_date, seen_close,
       TRY_CAST(return_ticks::DECIMAL(30, 0) * 0.0001 AS DECIMAL(10, 4)) AS seen_return,
       CAST(mean7::BIGINT * 0.0001 AS DECIMAL(14, 4)) AS seen_avg_7d,
       CAST(mean30::BIGINT * 0.0001 AS DECIMAL(14, 4)) AS seen_avg_30d,
       final.close AS final_close,
       CASE WHEN seen_date IS NULL THEN 'no_data' WHEN final.close IS NULL THEN 'withdrawn'
            WHEN final.close <> seen_close THEN 'corrected' ELSE 'confirmed' END AS verdict
FROM calls
LEFT JOIN rounded USING (call_id)
LEFT JOIN {{stage_bars}} AS final ON final.stock_id = calls.stock_id AND final.trade_date = seen_date
