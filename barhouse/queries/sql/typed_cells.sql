-- Types the text cells of the enclosing statement's bar_cells.
WITH numbers AS (
    SELECT * EXCLUDE (day, open, high, low, close, volume),
           CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') AND day NOT LIKE '0000%'
                THEN TRY_CAST(left(day, 10) AS DATE) END AS trade_date,
           nullif(regexp_extract(COLUMNS('^(open|high|low|close|volume)$'),
                                 '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') AS '\1'
    FROM bar_cells
    WHERE lower(close) NOT IN ('', 'nan')
      AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
)
SELECT * EXCLUDE (open, high, low, close, volume),
       TRY_CAST(open AS DECIMAL(14, 4)) AS open, TRY_CAST(high AS DECIMAL(14, 4)) AS high,
       TRY_CAST(low AS DECIMAL(14, 4)) AS low, TRY_CAST(close AS DECIMAL(14, 4)) AS close,
       TRY_CAST(trunc(TRY_CAST(volume AS DECIMAL(38, 18))) AS BIGINT) AS volume
FROM numbers
WHERE trade_date IS NOT NULL
