WITH sheet_lines AS (
    SELECT panel_id, line_no, [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells
    FROM (SELECT panel_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
          FROM (SELECT panel_id, regexp_split_to_array(body, '\r?\n') AS lines FROM vendor_panels))
), header AS (
    SELECT panel_id, width, place, lower(trim(split_part(name, '|', 1), ' ')) AS field,
           trim(substr(name, instr(name, '|') + 1), ' ') AS symbol
    FROM (SELECT panel_id, len(cells) AS width, unnest(cells) AS name,
                 generate_subscripts(cells, 1) AS place
          FROM sheet_lines WHERE line_no = 1)
    WHERE place > 1 AND contains(name, '|')
), layouts AS (
    SELECT panel_id, width, symbol,
           min(place) FILTER (field = 'open') AS o, min(place) FILTER (field = 'high') AS h,
           min(place) FILTER (field = 'low') AS l, min(place) FILTER (field = 'close') AS c,
           min(place) FILTER (field = 'volume') AS v
    FROM header GROUP BY ALL
), bar_cells AS (
    SELECT panel_id, line_no, symbol, cells[1] AS day, cells[o] AS open, cells[h] AS high,
           cells[l] AS low, cells[c] AS close, cells[v] AS volume
    FROM sheet_lines JOIN layouts USING (panel_id)
    WHERE line_no > 1 AND len(cells) = width
)
SELECT * FROM {{typed_cells}}
