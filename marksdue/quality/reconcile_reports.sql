-- uses: area_detail, branch_rows
SELECT snapshot_date, teacher,
       count(*) FILTER (report = 'area') AS area_rows,
       count(*) FILTER (report = 'branch') AS branch_rows,
       branch_rows - area_rows AS difference
FROM (
    SELECT snapshot_date, teacher, 'area' AS report FROM area_detail
    UNION ALL SELECT snapshot_date, clean_name, 'branch'
    FROM branch_rows SEMI JOIN report_runs USING (snapshot_date)
)
GROUP BY snapshot_date, teacher
