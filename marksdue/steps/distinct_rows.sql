SELECT DISTINCT snapshot_date, channel, teacher, class_type, class_date, start_time, level_unit,
       CASE channel WHEN 'online' THEN service_type END AS service_type
FROM raw_export
WHERE channel IN ('offline', 'online')
