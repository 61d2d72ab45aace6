-- uses: area_detail
SELECT snapshot_date, row_no, teacher, class_ts, start_time, class_type,
       teacher_position, teacher_center, teacher_area
FROM area_detail
