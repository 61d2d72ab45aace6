-- uses: area_detail
WITH staffing AS (
    SELECT snapshot_date, teacher_center, count(DISTINCT roster_name) AS teachers,
           coalesce(sum(teacher_working_days), 0)::BIGINT AS working_days
    FROM report_runs JOIN roster USING (roster_month)
    WHERE roster_name IS NOT NULL AND teacher_center IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, teacher_center, teachers, working_days,
       count(teacher) AS sessions, count(DISTINCT teacher) AS teachers_behind,
       CASE WHEN working_days > 0 THEN sessions / working_days END AS sessions_per_day
FROM staffing
LEFT JOIN (FROM area_detail WHERE strftime(class_ts, '%Y-%m') = roster_month)
    USING (snapshot_date, teacher_center)
GROUP BY 1, 2, 3, 4
