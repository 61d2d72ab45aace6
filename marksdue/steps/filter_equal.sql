-- uses: clean_sessions
SELECT * EXCLUDE (row_no) FROM clean_sessions WHERE teacher_area = 'JKT 1'
