-- uses: teacher_totals
SELECT teacher_totals.*, q1, q3, (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_fence
FROM teacher_totals
JOIN (
    SELECT snapshot_date, teacher_area,
           list_sort(list(sessions))[(count(*) + 3) // 4] AS q1,
           list_sort(list(sessions))[(3 * count(*) + 3) // 4] AS q3
    FROM teacher_totals
    GROUP BY ALL
) USING (snapshot_date, teacher_area)
WHERE sessions > upper_fence
