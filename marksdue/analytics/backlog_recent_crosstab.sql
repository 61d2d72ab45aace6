-- uses: monthly_backlog
SELECT snapshot_date, teacher_area, teacher,
       sum(if(back < 0, sessions, 0))::BIGINT AS later,
       sum(if(back = 0, sessions, 0))::BIGINT AS this_month,
       sum(if(back = 1, sessions, 0))::BIGINT AS month_1,
       sum(if(back = 2, sessions, 0))::BIGINT AS month_2,
       sum(if(back > 2, sessions, 0))::BIGINT AS earlier,
       sum(sessions)::BIGINT AS total
FROM (SELECT *, date_diff('month', month_end, snapshot_date) AS back FROM monthly_backlog)
GROUP BY ALL
HAVING this_month + month_1 + month_2 > 0
