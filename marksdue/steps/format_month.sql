-- uses: class_date_fields
SELECT snapshot_date, class_date, month_label FROM class_date_fields
