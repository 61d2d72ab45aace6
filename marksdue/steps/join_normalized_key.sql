-- uses: branch_report
SELECT * EXCLUDE (row_index, bucket_name) FROM branch_report
