-- uses: area_detail
WITH totals AS (
    SELECT snapshot_date,
           (4 - bit_count(grouping(bucket_name, teacher_area, teacher_center, teacher)))::INT
               AS depth,
           bucket_name, teacher_area, teacher_center, teacher,
           count(*) AS sessions, count(DISTINCT teacher) AS teachers,
           min(class_ts) AS oldest_class_ts
    FROM area_detail
    GROUP BY snapshot_date, ROLLUP (bucket_name, teacher_area, teacher_center, teacher)
)
SELECT *,
       CASE WHEN depth > 0 THEN sessions / sum(sessions) OVER (
           PARTITION BY snapshot_date, depth,
                        [bucket_name, teacher_area, teacher_center][1:depth - 1]
       ) END AS parent_share
FROM totals
