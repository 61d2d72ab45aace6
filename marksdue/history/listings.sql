-- uses: interpreted_rows
SELECT * EXCLUDE (teacher), r.teacher AS raw_teacher, clean_name AS teacher,
       class_ts::DATE AS class_day
FROM interpreted_rows r
WHERE r.teacher IS NOT NULL AND start_time IS NOT NULL AND class_ts IS NOT NULL
  AND class_type <> 'Staff Appointment'
