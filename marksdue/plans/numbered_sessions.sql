-- uses: interpreted_rows
-- The detail of every run before excluded sessions are removed.
WITH sessions AS (
    SELECT * FROM interpreted_rows
    WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, teacher, class_type, class_date, start_time ORDER BY src_order
    ) = 1
)
SELECT snapshot_date,
       row_number() OVER (
           PARTITION BY snapshot_date
           ORDER BY teacher_area, teacher_center, clean_name, class_ts, src_order, teacher_position
       ) - 1 AS row_no,
       clean_name AS teacher, class_ts, start_time, class_type,
       teacher_position, teacher_center, teacher_area,
       report_runs.roster_month, src_order, class_date, age_days,
       clean_name || strftime(class_ts, ' %d %b %Y ') || start_time || ' '
           || class_type AS session_id
FROM sessions
JOIN report_runs USING (snapshot_date)
LEFT JOIN roster ON roster.roster_month = report_runs.roster_month AND roster_name = clean_name
