-- uses: csv_export_rows
SELECT * EXCLUDE (file_name, feed, src_order) FROM csv_export_rows WHERE channel IS NOT NULL
