-- uses: class_date_fields
SELECT snapshot_date, class_date, age_days FROM class_date_fields
