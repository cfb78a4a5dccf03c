WITH names AS (
    SELECT request_id, place, upper(trim(piece, ' ')) AS name
    FROM (SELECT request_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
          FROM (SELECT request_id, string_split(symbols_text, ',') AS pieces FROM run_requests))
    WHERE name <> ''
), matched AS (
    SELECT *, place = min(place) OVER (PARTITION BY request_id, name) AS is_first
    FROM names
    LEFT JOIN (SELECT upper(symbol) AS name, arg_max(symbol, stock_id) AS spelling
               FROM stocks WHERE is_active GROUP BY ALL) USING (name)
), lists AS (
    SELECT request_id,
           list(spelling ORDER BY place) FILTER (spelling IS NOT NULL AND is_first) AS known,
           list(name ORDER BY place) FILTER (spelling IS NULL) AS strange
    FROM matched GROUP BY ALL
), outcomes AS (
    SELECT *, CASE WHEN coalesce(trim(symbols_text, ' '), '') = '' THEN 'all'
                   WHEN strange IS NOT NULL THEN 'unknown' WHEN known IS NULL THEN 'none'
                   ELSE 'subset' END AS outcome
    FROM run_requests LEFT JOIN lists USING (request_id)
)
SELECT request_id, outcome,
       CASE outcome WHEN 'all' THEN (SELECT count(*) FROM stocks WHERE is_active)
                    WHEN 'subset' THEN len(known) ELSE 0 END AS symbol_count,
       IF(outcome = 'subset', known, []) AS symbols, coalesce(strange, []) AS unknown_symbols
FROM outcomes
