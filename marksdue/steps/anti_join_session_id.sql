-- uses: area_detail
SELECT snapshot_date, teacher, class_ts, start_time, class_type, teacher_position, teacher_center,
       teacher_area, session_id
FROM area_detail
