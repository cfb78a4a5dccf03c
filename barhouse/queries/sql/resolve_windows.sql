WITH typed AS (
    SELECT *, nullif(trim(start_text, ' '), '') AS s, nullif(trim(end_text, ' '), '') AS e,
           CASE WHEN s SIMILAR TO '\d{4}-\d{2}-\d{2}' THEN TRY_CAST(s AS DATE) END AS given_start,
           CASE WHEN e SIMILAR TO '\d{4}-\d{2}-\d{2}' THEN TRY_CAST(e AS DATE) END AS given_end,
           CASE WHEN s IS NOT NULL OR e IS NOT NULL THEN 'BACKFILL_RANGE'
                WHEN raw_is_empty THEN 'BACKFILL' ELSE 'INCREMENTAL' END AS kind
    FROM run_requests
), checked AS (
    SELECT *, coalesce(given_end, run_date) AS until,
           coalesce(given_start, until - IF(kind = 'INCREMENTAL', 7, 365)) AS since,
           CASE WHEN s IS NOT NULL AND given_start IS NULL THEN 'bad_start'
                WHEN e IS NOT NULL AND given_end IS NULL THEN 'bad_end'
                WHEN since > run_date THEN 'future_start'
                WHEN since > until THEN 'start_after_end' END AS error
    FROM typed
)
SELECT request_id, IF(error IS NULL, kind, NULL) AS mode, IF(error IS NULL, since, NULL) AS start_date,
       IF(error IS NULL, least(until, run_date), NULL) AS last_date, last_date + 1 AS end_exclusive,
       error
FROM checked
