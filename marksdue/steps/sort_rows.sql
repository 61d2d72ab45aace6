-- uses: branch_report
SELECT * EXCLUDE (row_index, bucket_name),
       row_number() OVER (ORDER BY snapshot_date, row_index) AS position
FROM branch_report
