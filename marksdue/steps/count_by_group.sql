-- uses: branch_rows
SELECT snapshot_date, branch, count(*) AS sessions FROM branch_rows GROUP BY ALL
