-- uses: branch_rows
SELECT snapshot_date, branch,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY branch) AS line_no,
       count(*) AS sessions
FROM branch_rows
GROUP BY snapshot_date, branch
