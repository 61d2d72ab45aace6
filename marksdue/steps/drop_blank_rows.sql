SELECT * FROM raw_export
WHERE coalesce(teacher, class_type, class_date, start_time, level_unit, first_name, last_name,
               code, service_type, center_name) IS NOT NULL
