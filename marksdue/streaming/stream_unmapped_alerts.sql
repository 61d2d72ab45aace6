-- uses: interpreted_rows
SELECT DISTINCT report_runs.roster_month, clean_name AS teacher,
       CASE WHEN roster_name IS NULL THEN 'not_listed' ELSE 'blank_area' END AS reason
FROM interpreted_rows
JOIN report_runs USING (snapshot_date)
LEFT JOIN roster ON roster.roster_month = report_runs.roster_month AND roster_name = clean_name
WHERE clean_name IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'
  AND teacher_area IS NULL
