WITH requests AS (
    SELECT make_timestamp(epoch_us(min(fetched_at)))::DATE AS fetch_date, count(*) AS attempts,
           count(*) FILTER (verdict = 'error') AS errors, min(attempt) FILTER (bars > 0) AS served_at
    FROM {{check_downloads}}
    JOIN (SELECT DISTINCT download_id, fetched_at FROM vendor_downloads) USING (download_id)
    GROUP BY batch_id, symbol
)
SELECT fetch_date, count(*) AS requests, sum(attempts)::BIGINT AS attempts,
       sum(errors)::BIGINT AS errors, count(*) FILTER (served_at <= 1) AS served_at_once,
       count(*) FILTER (served_at > 1) AS saved_by_retry,
       count(*) FILTER (served_at IS NULL) AS never_served
FROM requests
GROUP BY fetch_date
