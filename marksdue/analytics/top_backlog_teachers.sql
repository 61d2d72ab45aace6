-- uses: teacher_totals
SELECT *,
       rank() OVER (PARTITION BY snapshot_date, teacher_area ORDER BY sessions DESC)::INT
           AS backlog_rank,
       sessions / sum(sessions) OVER (PARTITION BY snapshot_date, teacher_area) AS area_share
FROM teacher_totals
QUALIFY backlog_rank <= 10
