SELECT log_id, runs.batch_id, count(DISTINCT check_name) AS checks_seen,
       count(DISTINCT check_name) FILTER (severity = 'ERROR' AND NOT passed) AS errors,
       min(checked_at) AS first_check_at,
       CASE WHEN checks_seen = 0 THEN 'unchecked' WHEN errors > 0 THEN 'failed'
            WHEN checks_seen < 10 THEN 'incomplete' ELSE 'passed' END AS verdict
FROM ingestion_log AS runs
LEFT JOIN quality_log AS results
     ON results.batch_id = runs.batch_id
    AND checked_at BETWEEN run_ended_at AND run_ended_at + INTERVAL 1 HOUR
WHERE status IN ('SUCCESS', 'PARTIAL') AND run_ended_at IS NOT NULL
GROUP BY log_id, runs.batch_id
