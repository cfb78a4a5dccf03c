-- Each distinct download with its lines and the plain names in its header.
SELECT *, regexp_split_to_array(body, '\r?\n') AS lines,
       [lower(trim(split_part(name, '|', 1), ' ')) FOR name IN string_split(lines[1], ',')] AS names
FROM (SELECT DISTINCT * FROM vendor_downloads)
