SELECT snapshot_date, teacher, class_type, class_date, start_time, src_order FROM raw_export
