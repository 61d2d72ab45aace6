-- uses: interpreted_rows
WITH unreadable AS (
    SELECT DISTINCT snapshot_date, teacher, class_type, class_date, start_time, code
    FROM interpreted_rows
    WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'
      AND class_date IS NOT NULL AND class_ts IS NULL
),
known_days AS (
    SELECT code, teacher, class_type, start_time, min(class_ts::DATE) AS voted
    FROM interpreted_rows
    GROUP BY ALL HAVING count(DISTINCT class_ts::DATE) = 1
),
winners AS (
    SELECT snapshot_date, teacher, class_type, class_date, start_time, voted
    FROM unreadable LEFT JOIN known_days USING (code, teacher, class_type, start_time)
    GROUP BY snapshot_date, teacher, class_type, class_date, start_time, voted
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, teacher, class_type, class_date, start_time
        ORDER BY count(voted) DESC, voted DESC
    ) = 1
),
readings AS (
    SELECT *, coalesce(
               try_strptime(regexp_extract(class_date, '\b[12]\d{3}-\d\d?-\d\d?'), '%Y-%m-%d'),
               try_strptime(regexp_extract(class_date, '\b\d\d?/\d\d?/[12]\d{3}\b'), '%d/%m/%Y')
           )::DATE AS written
    FROM winners
)
SELECT * EXCLUDE (voted, written), coalesce(written, voted) AS suggested_day,
       CASE WHEN written IS NOT NULL THEN 'text' WHEN voted IS NOT NULL THEN 'students' END AS basis
FROM readings
