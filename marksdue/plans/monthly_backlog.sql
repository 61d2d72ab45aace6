-- uses: area_detail
WITH counts AS (
    SELECT snapshot_date, teacher_area, teacher, last_day(class_ts) AS month_end,
           count(*) AS sessions
    FROM area_detail ANTI JOIN excluded_teachers USING (teacher)
    WHERE teacher_area IS NOT NULL AND age_days <= 365
    GROUP BY ALL
)
SELECT snapshot_date, teacher_area, teacher, month_end,
       strftime(month_end, '%b %Y') AS month_label,
       dense_rank() OVER (PARTITION BY snapshot_date ORDER BY month_end DESC)::INT AS month_no,
       coalesce(sessions, 0) AS sessions
FROM (SELECT DISTINCT snapshot_date, teacher_area, teacher FROM counts)
JOIN (SELECT DISTINCT snapshot_date, month_end FROM counts) USING (snapshot_date)
LEFT JOIN counts USING (snapshot_date, teacher_area, teacher, month_end)
