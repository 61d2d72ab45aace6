-- uses: ingest_export_files
SELECT site_id, snapshot_date, count(DISTINCT file_id) AS files, count(*) AS export_rows,
       count(DISTINCT code) AS students,
       count(DISTINCT [teacher, class_type, class_date, start_time]) AS raw_sessions
FROM ingest_export_files
GROUP BY ALL
