-- uses: interpreted_rows
SELECT src_order, class_ts, snapshot_date AS date_exported FROM interpreted_rows
