-- uses: area_detail
SELECT snapshot_date, teacher_area,
       CASE WHEN age_days IS NULL THEN 'unknown' WHEN age_days < 0 THEN 'future'
            WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 30 THEN '8-30'
            WHEN age_days <= 90 THEN '31-90' WHEN age_days <= 365 THEN '91-365'
            ELSE 'over_365' END AS age_band,
       count(*) AS sessions, count(DISTINCT teacher) AS teachers,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, teacher_area) AS area_share
FROM area_detail
GROUP BY 1, 2, 3
