-- uses: area_detail
SELECT snapshot_date, teacher,
       CASE WHEN EXISTS (FROM roster
           WHERE roster_name = teacher AND roster.roster_month = d.roster_month)
                THEN 'blank_area'
            WHEN EXISTS (FROM roster WHERE roster_name = teacher) THEN 'other_month'
            ELSE 'unknown' END AS reason,
       sessions
FROM (
    SELECT snapshot_date, roster_month, teacher, count(*) AS sessions
    FROM area_detail WHERE teacher_area IS NULL GROUP BY ALL
) d
