-- uses: sightings
WITH overdue AS (
    SELECT teacher, snapshot_date, snapshot_no, next_date, count(*) AS sessions
    FROM sightings WHERE snapshot_date - class_day > 30 GROUP BY ALL
)
SELECT teacher, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end,
       count(*) AS snapshots, max(sessions) AS peak_overdue, bool_or(next_date IS NULL) AS ongoing
FROM (SELECT *, snapshot_no - rank() OVER (PARTITION BY teacher ORDER BY snapshot_no) AS streak
    FROM overdue)
GROUP BY teacher, streak
HAVING count(*) >= 3
