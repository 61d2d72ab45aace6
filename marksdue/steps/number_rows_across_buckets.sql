-- uses: branch_report
SELECT snapshot_date, bucket_name, row_index, teacher FROM branch_report
