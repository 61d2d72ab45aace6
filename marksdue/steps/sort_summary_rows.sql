-- uses: teacher_totals
SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY teacher_area, teacher) AS line_no
FROM teacher_totals
