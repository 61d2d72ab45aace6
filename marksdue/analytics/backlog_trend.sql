-- uses: area_detail
WITH counts AS (
    SELECT snapshot_date, teacher_center, count(row_no) AS sessions
    FROM (
        SELECT teacher_center,
               unnest((SELECT list(DISTINCT snapshot_date) FROM area_detail)) AS snapshot_date
        FROM (SELECT DISTINCT teacher_center FROM area_detail WHERE teacher_center IS NOT NULL)
    ) LEFT JOIN area_detail USING (snapshot_date, teacher_center)
    GROUP BY ALL
)
SELECT *,
       sessions - lag(sessions) OVER center AS growth,
       avg(sessions) OVER (center ROWS 3 PRECEDING) AS moving_average,
       coalesce(sessions > max(sessions)
           OVER (center ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS new_high
FROM counts
WINDOW center AS (PARTITION BY teacher_center ORDER BY snapshot_date)
