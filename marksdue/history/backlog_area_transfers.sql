-- uses: sightings, chosen_roster_rows
WITH placed AS (
    SELECT sightings.*, teacher_area
    FROM sightings
    LEFT JOIN report_runs USING (snapshot_date)
    LEFT JOIN chosen_roster_rows c
        ON roster_name = teacher AND c.roster_month = report_runs.roster_month
)
SELECT later.snapshot_date, earlier.teacher_area AS from_area, later.teacher_area AS to_area,
       count(*) AS sessions, count(DISTINCT teacher) AS teachers
FROM placed earlier JOIN placed later USING (teacher, class_day, start_time, class_type)
WHERE later.snapshot_no = earlier.snapshot_no + 1 AND from_area IS DISTINCT FROM to_area
GROUP BY ALL
