-- uses: ingest_export_files
SELECT * FROM raw_export UNION ALL BY NAME SELECT * FROM ingest_export_files
