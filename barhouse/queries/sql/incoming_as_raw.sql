-- The enclosing statement's incoming bars as raw rows that are newer than any other.
SELECT *, 0 AS id, 'quote_api' AS source, TIMESTAMPTZ 'infinity' AS ingested_at, '' AS batch_id
FROM incoming
