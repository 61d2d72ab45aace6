-- uses: interpreted_rows
WITH teachers AS (
    SELECT DISTINCT snapshot_date, clean_name FROM interpreted_rows
    WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'
),
placed AS (
    SELECT roster_name AS clean_name, roster_month, true AS has_area FROM roster
    GROUP BY ALL HAVING count(teacher_area) = count(*)
),
fits AS (
    SELECT snapshot_date, roster_month, count(*) AS teachers,
           count(*) - count(has_area) AS unmapped_teachers
    FROM (SELECT *, unnest((SELECT list(DISTINCT roster_month) FROM roster)) AS roster_month
          FROM teachers)
    LEFT JOIN placed USING (clean_name, roster_month)
    GROUP BY ALL
)
SELECT *, row_number() OVER (
              PARTITION BY snapshot_date ORDER BY unmapped_teachers, roster_month DESC
          ) = 1 AS best_fit
FROM fits
