-- uses: ingest_export_files
-- The lines of the CSV exports in the shape of raw_export. Only complete folders have channels.
WITH files AS (
    SELECT file_id, file_name,
           CASE WHEN file_name IN ('Pending List.csv', 'Pending List (1).csv') THEN 'offline'
                WHEN file_name IN ('Pending List (2).csv', 'Pending List (3).csv') THEN 'online'
           END AS feed,
           count(feed) OVER (PARTITION BY site_id, snapshot_date) = 4 AS complete
    FROM export_files
)
SELECT ingest_export_files.*, file_name, feed, CASE WHEN complete THEN feed END AS channel,
       row_number() OVER (ORDER BY file_id, line_no) AS src_order
FROM ingest_export_files JOIN files USING (file_id)
