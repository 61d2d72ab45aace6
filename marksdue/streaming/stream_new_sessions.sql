-- uses: listings
SELECT DISTINCT teacher, class_day, start_time, class_type,
       teacher || strftime(class_day, ' %d %b %Y ') || start_time || ' ' || class_type AS session_id
FROM listings
