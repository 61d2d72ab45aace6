-- uses: raw_export=csv_export_rows, branch_report
SELECT snapshot_date, branch, bucket_name, count(*) AS sessions FROM branch_report GROUP BY ALL
