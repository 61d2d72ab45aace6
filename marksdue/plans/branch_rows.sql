-- uses: interpreted_rows
-- The branch report's detail without numbers, with the clean name of each row's spelling.
SELECT sessions.* EXCLUDE (teacher, branch_key), sessions.branch_key AS teacher,
       branch AS listed_branch, coalesce(branch, 'Other') AS branch
FROM (
    SELECT DISTINCT snapshot_date, channel, teacher, branch_key, clean_name, class_type, class_date,
           start_time, level_unit, CASE channel WHEN 'online' THEN service_type END AS service_type
    FROM interpreted_rows
    WHERE channel IN ('offline', 'online')
) sessions
LEFT JOIN (
    SELECT branch_key, branch FROM branch_roster LEFT JOIN tidied_names ON spelling = teacher
) listed
    ON sessions.branch_key IS NOT DISTINCT FROM listed.branch_key
