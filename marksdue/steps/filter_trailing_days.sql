-- uses: clean_sessions
SELECT * EXCLUDE (row_no) FROM clean_sessions WHERE class_ts > snapshot_date - INTERVAL 366 DAY
