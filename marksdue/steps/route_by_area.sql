-- uses: clean_sessions
SELECT clean_sessions.* EXCLUDE (row_no), bucket_name
FROM clean_sessions LEFT JOIN area_routes ON area_label = teacher_area
