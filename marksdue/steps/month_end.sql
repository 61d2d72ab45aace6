-- uses: class_date_fields
SELECT snapshot_date, class_date, month_end FROM class_date_fields
