SELECT DISTINCT ON (snapshot_date, teacher, class_type, class_date, start_time) *
FROM raw_export
ORDER BY src_order
