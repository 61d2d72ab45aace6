SELECT src_order, snapshot_date, file_name, channel, teacher AS "Teacher",
       class_type AS "Class Type",
       class_date AS "Date", start_time AS "Start Time", level_unit AS "Level / Unit",
       first_name AS "First Name", last_name AS "Last Name", code AS "Code",
       service_type AS "Service Type", center_name AS "Center Name"
FROM raw_export
