SELECT to_timestamp(epoch(date_trunc('hour', landed))) AS hour_start, source, count(*) AS row_count,
       count(*) - count(close) AS null_close, count(*) FILTER (is_non_positive) AS non_positive,
       count(*) FILTER (is_inconsistent) AS inconsistent,
       count(*) FILTER (trade_date > landed::DATE) AS future_dated,
       count(*) FILTER (trade_date < landed::DATE - 7) AS backdated
FROM {{landing_faults}}
GROUP BY 1, 2
