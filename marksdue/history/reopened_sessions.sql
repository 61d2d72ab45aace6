-- uses: sightings
SELECT *, session_id IN (SELECT session_id FROM excluded_sessions) AS already_excluded
FROM (
    SELECT teacher, class_day, start_time, class_type, snapshot_date AS returned_on,
           lag(snapshot_date) OVER life AS last_before,
           snapshot_no - lag(snapshot_no) OVER life - 1 AS missed_snapshots,
           teacher || strftime(class_day, ' %d %b %Y ') || start_time || ' '
               || class_type AS session_id
    FROM sightings
    WINDOW life AS (PARTITION BY teacher, class_day, start_time, class_type ORDER BY snapshot_date)
)
WHERE missed_snapshots > 0
