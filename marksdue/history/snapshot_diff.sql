-- uses: sightings
SELECT snapshot_date, teacher, previous_date,
       count(*) FILTER (was_listed IS NULL) AS opened,
       count(*) FILTER (is_listed IS NULL) AS cleared,
       count(*) FILTER (was_listed AND is_listed) AS carried
FROM (SELECT teacher, class_day, start_time, class_type, snapshot_no, true AS is_listed
    FROM sightings)
FULL JOIN (
    SELECT teacher, class_day, start_time, class_type, snapshot_no + 1 AS snapshot_no,
           true AS was_listed
    FROM sightings
) USING (teacher, class_day, start_time, class_type, snapshot_no)
JOIN calendar USING (snapshot_no)
WHERE previous_date IS NOT NULL
GROUP BY ALL
