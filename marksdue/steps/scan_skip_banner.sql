-- uses: ingest_export_files
SELECT * FROM ingest_export_files
