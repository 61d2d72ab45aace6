-- uses: area_detail
SELECT roster_month, roster_name, roster_rows, variants, coalesce(extra_rows, 0) AS extra_rows
FROM (
    SELECT roster_month, roster_name, count(*) AS roster_rows,
           count(DISTINCT [teacher_position, teacher_center, teacher_area]) AS variants
    FROM roster WHERE roster_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
LEFT JOIN (
    SELECT roster_month, teacher AS roster_name, count(*) - count(DISTINCT src_order) AS extra_rows
    FROM area_detail GROUP BY ALL
) USING (roster_month, roster_name)
