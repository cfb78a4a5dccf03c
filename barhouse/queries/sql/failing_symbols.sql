WITH lists AS (
    SELECT *, string_split(substr(message, instr(message, 'failed symbols: ') + 16), ',') AS pieces
    FROM ingestion_log WHERE contains(message, 'failed symbols: ')
), named AS (
    SELECT DISTINCT log_id, run_started_at,
           trim(unnest(IF(length(message) >= 2000, array_pop_back(pieces), pieces)), ' ') AS symbol
    FROM lists
)
SELECT symbol, count(*) AS failed_runs, min(run_started_at) AS first_failed_at,
       max(run_started_at) AS last_failed_at, last_landed_at,
       count(*) FILTER (coalesce(run_started_at > last_landed_at, true)) AS failures_since_landing
FROM named
LEFT JOIN (SELECT symbol, max(ingested_at) AS last_landed_at FROM raw_prices GROUP BY ALL) USING (symbol)
WHERE symbol <> ''
GROUP BY symbol, last_landed_at
