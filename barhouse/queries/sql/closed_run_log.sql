-- The run log after merging the grades, without the ids that new rows are free to get.
WITH grades AS (
    SELECT * FROM {{run_grade}}
    JOIN (SELECT batch_id, min(fetched_at) AS first_fetch, max(fetched_at) AS run_ended_at
          FROM vendor_downloads GROUP BY ALL) USING (batch_id)
), merged AS (
    SELECT grades.* EXCLUDE (first_fetch), coalesce(run_started_at, first_fetch) AS run_started_at,
           IF(log_id IS NULL, 'added', 'closed') AS action
    FROM grades LEFT JOIN ingestion_log USING (batch_id)
    WHERE log_id IS NULL OR ingestion_log.status = 'RUNNING'
)
SELECT * FROM merged
UNION ALL BY NAME
SELECT * EXCLUDE (log_id), 'kept' AS action FROM ingestion_log ANTI JOIN merged USING (batch_id)
