-- uses: csv_export_rows
SELECT src_order, snapshot_date, file_name, feed AS channel, teacher, class_type, class_date,
       start_time, level_unit, first_name, last_name, code, service_type, center_name
FROM csv_export_rows
