-- uses: run_statuses, monthly_backlog
WITH sizes(snapshot_date, table_name, row_count) AS (
    SELECT snapshot_date, 'Summary', count(DISTINCT (teacher_area, teacher))
    FROM monthly_backlog GROUP BY 1
    UNION ALL SELECT snapshot_date, 'All Area', count(*) FROM area_detail GROUP BY 1
    UNION ALL SELECT snapshot_date, bucket_name, count(*) FROM area_detail GROUP BY 1, 2
),
every_table AS (
    SELECT *,
           unnest(['Summary', 'All Area'] || (SELECT list(DISTINCT bucket_name) FROM area_routes))
               AS table_name
    FROM run_statuses
)
SELECT snapshot_date, table_name, roster_month, status, coalesce(row_count, 0) AS row_count
FROM every_table LEFT JOIN sizes USING (snapshot_date, table_name)
