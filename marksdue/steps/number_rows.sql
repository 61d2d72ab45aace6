-- uses: numbered_sessions
SELECT snapshot_date, teacher_area, teacher_center, teacher, class_ts, src_order, teacher_position,
       row_no
FROM numbered_sessions
