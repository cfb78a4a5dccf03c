WITH counted AS (
    SELECT *,
           [field FOR field IN ['open', 'high', 'low', 'close', 'volume']
            IF NOT list_contains(names, field)] AS lacking,
           coalesce(len([line FOR line IN lines[2:] IF line <> '']), 0) AS data_lines,
           coalesce(found, 0) AS bars
    FROM {{download_lines}}
    LEFT JOIN (SELECT download_id, count(*) AS found FROM {{normalise_downloads}} GROUP BY ALL)
         USING (download_id)
)
SELECT download_id, batch_id, symbol, attempt,
       CASE WHEN body IS NULL THEN 'error' WHEN data_lines = 0 THEN 'empty'
            WHEN len(lacking) > 0 THEN 'missing_columns' WHEN bars = 0 THEN 'no_bars'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'missing_columns' THEN array_to_string(lacking, ',') END AS missing,
       data_lines, bars
FROM counted
