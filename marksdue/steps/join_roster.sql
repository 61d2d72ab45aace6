-- uses: numbered_sessions
SELECT snapshot_date, teacher, class_ts, start_time, class_type,
       teacher_position, teacher_center, teacher_area
FROM numbered_sessions
