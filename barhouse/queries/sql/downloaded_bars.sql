-- Typed bars with what their download asked for and when.
SELECT *
FROM {{normalise_downloads}}
JOIN (SELECT DISTINCT download_id, start_date, end_date, fetched_at FROM vendor_downloads)
     USING (download_id)
