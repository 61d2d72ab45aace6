-- uses: sightings
SELECT *, (SELECT min(snapshot_date) FROM calendar WHERE snapshot_date > last_seen) AS cleared_on
FROM (
    SELECT teacher, class_day, start_time, class_type,
           min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS times_seen
    FROM sightings
    GROUP BY ALL
)
