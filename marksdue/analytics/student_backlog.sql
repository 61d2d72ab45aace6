-- uses: listings, calendar
SELECT code,
       last(first_name ORDER BY snapshot_date, src_order) AS first_name,
       last(last_name ORDER BY snapshot_date, src_order) AS last_name,
       count(DISTINCT (teacher, class_day, start_time, class_type)) AS sessions,
       count(DISTINCT teacher) AS teachers,
       count(DISTINCT (teacher, class_day, start_time, class_type))
           FILTER (next_date IS NULL) AS open_sessions,
       min(class_day) FILTER (next_date IS NULL) AS oldest_open_day,
       first(teacher ORDER BY class_day, teacher) FILTER (next_date IS NULL) AS oldest_open_teacher
FROM listings JOIN calendar USING (snapshot_date)
WHERE code IS NOT NULL
GROUP BY code
