-- uses: listings
SELECT snapshot_date, teacher, class_day, start_time, class_type,
       count(DISTINCT (raw_teacher, class_date)) AS times_counted,
       count(DISTINCT raw_teacher) AS spellings,
       min(src_order) AS first_src_order
FROM listings
GROUP BY ALL
HAVING times_counted > 1
