-- uses: branch_report
SELECT teacher, class_type, class_date AS date, start_time, level_unit, branch, service_type,
       row_index AS "index", snapshot_date, bucket_name AS table_name
FROM branch_report
WHERE bucket_name IS NOT NULL
