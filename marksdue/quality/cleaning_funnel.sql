-- uses: area_detail
WITH typed AS (
    SELECT DISTINCT snapshot_date, teacher, class_type, class_date, start_time FROM raw_export
),
not_staff AS (SELECT * FROM typed WHERE class_type IS DISTINCT FROM 'Staff Appointment'),
staying AS (SELECT * FROM area_detail ANTI JOIN excluded_teachers USING (teacher))
SELECT day AS snapshot_date,
       (SELECT count(*) FROM raw_export WHERE snapshot_date = day) AS export_rows,
       (SELECT count(*) FROM typed WHERE snapshot_date = day) AS distinct_sessions,
       (SELECT count(*) FROM not_staff WHERE snapshot_date = day) AS without_staff,
       (SELECT count(teacher) FROM not_staff WHERE snapshot_date = day) AS with_teacher,
       (SELECT count(*) FROM numbered_sessions WHERE snapshot_date = day) AS joined_rows,
       (SELECT count(*) FROM area_detail WHERE snapshot_date = day) AS detail_rows,
       (SELECT count(*) FROM staying WHERE snapshot_date = day) AS not_resigned,
       (SELECT count(*) FROM staying WHERE snapshot_date = day AND age_days <= 365) AS in_lookback,
       (SELECT count(teacher_area)
           FROM staying WHERE snapshot_date = day AND age_days <= 365) AS summary_sessions
FROM (SELECT snapshot_date AS day FROM report_runs)
