-- uses: area_detail
SELECT snapshot_date, roster_month,
       CASE WHEN snapshot_date NOT IN (SELECT snapshot_date FROM raw_export) THEN 'no_export'
            WHEN roster_month NOT IN (SELECT roster_month FROM roster) THEN 'no_roster'
            WHEN snapshot_date IN (
                SELECT snapshot_date FROM interpreted_rows
                WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'
                  AND class_date IS NOT NULL AND class_ts IS NULL) THEN 'bad_date'
            WHEN snapshot_date IN (
                SELECT snapshot_date FROM area_detail WHERE teacher_area IS NULL) THEN 'unmapped'
            WHEN snapshot_date IN (
                SELECT snapshot_date FROM area_detail WHERE bucket_name IS NULL) THEN 'unrouted'
            ELSE 'published' END AS status
FROM report_runs
