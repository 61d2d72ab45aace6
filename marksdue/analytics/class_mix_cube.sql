-- uses: listings
SELECT snapshot_date, grouping(channel, class_type, service_type)::INT AS rolled_up,
       channel, class_type, service_type,
       count(*) AS export_rows,
       count(DISTINCT (teacher, class_day, start_time, class_type)) AS sessions,
       count(DISTINCT code) AS students
FROM listings
GROUP BY snapshot_date, CUBE (channel, class_type, service_type)
