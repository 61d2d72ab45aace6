-- uses: interpreted_rows
SELECT typed.branch_key AS teacher, export_rows, branch,
       coalesce(branch, 'Other') AS reported_branch
FROM (
    SELECT branch_key, count(*) AS export_rows FROM interpreted_rows
    WHERE teacher IS NOT NULL GROUP BY teacher, branch_key
) typed
LEFT JOIN (SELECT branch_key, branch FROM branch_roster JOIN tidied_names ON spelling = teacher)
    USING (branch_key)
