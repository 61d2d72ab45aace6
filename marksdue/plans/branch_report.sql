-- uses: branch_rows
SELECT snapshot_date,
       row_number() OVER (
           PARTITION BY snapshot_date
           ORDER BY teacher, channel, class_date, start_time, class_type, level_unit, service_type,
               branch
       ) AS row_index,
       teacher, channel, class_type, class_date, start_time, level_unit, service_type, branch,
       bucket_name
FROM branch_rows LEFT JOIN branch_routes ON branch_label = branch
