-- uses: raw_export=csv_export_rows, monthly_backlog, run_statuses
SELECT snapshot_date, teacher_area, teacher, month_end, month_label, sessions,
       status = 'published' AS published
FROM monthly_backlog JOIN run_statuses USING (snapshot_date)
WHERE sessions > 0
