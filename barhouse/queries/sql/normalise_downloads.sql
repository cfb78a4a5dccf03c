WITH split AS (
    SELECT download_id, line_no, batch_id, symbol, names,
           [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
          FROM {{download_lines}})
), bar_cells AS (
    SELECT download_id, line_no, batch_id, symbol,
           cells[coalesce(list_position(names, 'date'), 1)] AS day,
           cells[list_position(names, 'open')] AS open, cells[list_position(names, 'high')] AS high,
           cells[list_position(names, 'low')] AS low, cells[list_position(names, 'close')] AS close,
           cells[list_position(names, 'volume')] AS volume
    FROM split
    WHERE line_no > 1 AND len(cells) = len(names)
)
SELECT * FROM {{typed_cells}}
