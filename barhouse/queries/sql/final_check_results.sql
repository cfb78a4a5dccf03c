-- Each batch's last result of each check, and all results without a batch.
SELECT * FROM quality_log
QUALIFY batch_id IS NULL
     OR row_number() OVER (PARTITION BY batch_id, check_name ORDER BY checked_at DESC, check_id DESC) = 1
