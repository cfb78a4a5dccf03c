SELECT sector, (row_number() OVER (ORDER BY sector))::INT AS position
FROM stocks WHERE is_active AND sector <> '' GROUP BY sector
