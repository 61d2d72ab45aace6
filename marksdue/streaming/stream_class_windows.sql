-- uses: listings
SELECT window_start, center_name, window_start + 28 AS window_end, count(*) AS sessions
FROM (
    SELECT center_name, class_day - unnest(range(28))::INT AS window_start
    FROM (SELECT DISTINCT teacher, class_day, start_time, class_type, center_name FROM listings)
)
WHERE isodow(window_start) = 1
GROUP BY ALL
