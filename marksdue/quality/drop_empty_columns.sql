SELECT snapshot_date, file_name, column_name,
       count(cell) AS filled_rows,
       count(*) - count(cell) AS null_rows,
       count(cell) > 0
           OR column_name IN ('teacher', 'class_type', 'class_date', 'start_time') AS kept
FROM raw_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    teacher, class_type, class_date, start_time, level_unit, first_name, last_name, code,
    service_type, center_name))
GROUP BY snapshot_date, file_name, column_name
