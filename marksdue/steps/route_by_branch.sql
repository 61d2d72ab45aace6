-- uses: branch_report
SELECT * EXCLUDE (row_index) FROM branch_report
