SELECT * FROM raw_export WHERE snapshot_date = DATE '2024-03-24'
