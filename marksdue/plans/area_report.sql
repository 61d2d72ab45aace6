-- uses: report_runs=current_run, run_statuses
SELECT row_no, teacher, class_ts, start_time, class_type, teacher_position, teacher_center,
       teacher_area, snapshot_date AS date_exported, bucket_name, status = 'published' AS published
FROM area_detail JOIN run_statuses USING (snapshot_date)
