WITH parsed AS (
    SELECT *, regexp_extract(message, '^window ([A-Z_]+) (\d{4}-\d\d-\d\d) -> (\d{4}-\d\d-\d\d);',
                             ['kind', 'since', 'until']) AS named
    FROM ingestion_log
), dated AS (
    SELECT *, TRY_CAST(named.since AS DATE) AS since, TRY_CAST(named.until AS DATE) AS until,
           since IS NOT NULL AND until IS NOT NULL AS is_real
    FROM parsed
)
SELECT log_id, batch_id, status, symbols_ok, symbols_failed, rows_inserted,
       IF(is_real, named.kind, NULL) AS mode, IF(is_real, since, NULL) AS window_start,
       IF(is_real, until, NULL) AS window_end,
       count(check_id) AS checks_total, count(*) FILTER (passed) AS checks_passed,
       count(*) FILTER (NOT passed AND severity = 'ERROR') AS errors,
       count(*) FILTER (NOT passed AND severity = 'WARN') AS warnings
FROM dated LEFT JOIN {{final_check_results}} USING (batch_id)
GROUP BY ALL
