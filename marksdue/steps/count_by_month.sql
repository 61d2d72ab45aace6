-- uses: monthly_backlog
SELECT snapshot_date, teacher_area, teacher, month_end, sessions
FROM monthly_backlog WHERE sessions > 0
