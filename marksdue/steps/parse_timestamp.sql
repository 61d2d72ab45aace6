-- uses: class_date_fields
SELECT snapshot_date, class_date, class_ts FROM class_date_fields
