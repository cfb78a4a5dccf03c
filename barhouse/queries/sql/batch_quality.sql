SELECT batch_id, count(*) AS row_count, count(*) FILTER (copy_no = 2) AS duplicate_keys,
       count(*) - count(close) AS null_close, count(*) FILTER (is_non_positive) AS non_positive,
       count(*) FILTER (is_inconsistent) AS inconsistent,
       count(*) FILTER (trade_date > landed::DATE) AS future_dated,
       count(*) - count(stock_id) AS untracked,
       duplicate_keys + null_close + non_positive + inconsistent + future_dated + untracked = 0 AS passed
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, symbol, trade_date) AS copy_no
      FROM {{landing_faults}})
LEFT JOIN stocks USING (symbol)
GROUP BY batch_id
