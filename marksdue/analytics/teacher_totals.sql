-- uses: monthly_backlog
SELECT snapshot_date, teacher_area, teacher, sum(sessions)::BIGINT AS sessions
FROM monthly_backlog GROUP BY ALL
