-- uses: area_report_backfill
SELECT snapshot_date,
       row_number() OVER (
           PARTITION BY snapshot_date ORDER BY bucket_no NULLS FIRST, table_name DESC
       )::INT AS position,
       table_name, row_count
FROM area_report_backfill
LEFT JOIN (SELECT bucket_name, min(bucket_no) AS bucket_no FROM area_routes GROUP BY 1)
    ON bucket_name = table_name
WHERE status = 'published'
