-- uses: sightings
SELECT teacher, class_day, start_time,
       count(DISTINCT class_type) AS sessions,
       string_agg(DISTINCT class_type, '|' ORDER BY class_type) AS class_types,
       max(snapshot_date) FILTER (together > 1) AS last_together
FROM (
    SELECT *, count(*) OVER (PARTITION BY teacher, class_day, start_time, snapshot_date) AS together
    FROM sightings
)
GROUP BY ALL
HAVING sessions > 1
