-- uses: area_detail
SELECT snapshot_date,
       count(row_no) AS total_rows,
       count(bucket_name) AS routed_rows,
       count(row_no) - count(teacher_area) AS null_area_rows,
       count(teacher_area) - count(bucket_name) AS unrouted_rows,
       coalesce(string_agg(DISTINCT teacher_area, '|' ORDER BY teacher_area)
                FILTER (bucket_name IS NULL), '') AS unrouted_labels,
       total_rows = routed_rows AS passed
FROM report_runs LEFT JOIN area_detail USING (snapshot_date)
GROUP BY snapshot_date
