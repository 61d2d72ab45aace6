-- uses: listings, calendar
-- One row per tracked session and snapshot that lists it.
SELECT DISTINCT teacher, class_day, start_time, class_type, calendar.*
FROM listings JOIN calendar USING (snapshot_date)
