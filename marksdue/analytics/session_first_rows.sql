SELECT src_order, snapshot_date, teacher, class_type, class_date, start_time,
       channel, level_unit, service_type, center_name,
       count(*) OVER typed AS export_rows, count(DISTINCT code) OVER typed AS students
FROM raw_export
WINDOW typed AS (PARTITION BY snapshot_date, teacher, class_type, class_date, start_time)
QUALIFY src_order = min(src_order) OVER typed
