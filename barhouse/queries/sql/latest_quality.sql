WITH shown AS (
    SELECT check_id, (row_number() OVER (ORDER BY passed, severity, check_name, check_id))::INT AS position,
           * EXCLUDE (check_id)
    FROM quality_log
    WHERE batch_id = (SELECT batch_id FROM quality_log WHERE batch_id IS NOT NULL
                      ORDER BY checked_at DESC, check_id DESC LIMIT 1)
    QUALIFY position <= 50
)
SELECT *, (count(*) OVER ())::INT AS total_checks,
       (count(*) FILTER (passed) OVER ())::INT AS passed_checks,
       (count(*) FILTER (NOT passed) OVER ())::INT AS failed_checks
FROM shown
