-- uses: run_statuses, roster_month_fit, class_date_suggestions, area_label_suggestions, alias_suggestions
WITH held AS (
    SELECT snapshot_date, coalesce(best.roster_month, run_statuses.roster_month) AS roster_month
    FROM run_statuses
    LEFT JOIN (SELECT * FROM roster_month_fit WHERE best_fit) best USING (snapshot_date)
    WHERE status NOT IN ('published', 'no_export')
),
mended_rows AS (
    SELECT r.*, held.roster_month, coalesce(suggested_name, clean_name) AS new_name,
           coalesce(suggested_day::VARCHAR, r.class_date) AS new_date,
           CASE WHEN year(suggested_day) BETWEEN 1678 AND 2261 THEN suggested_day
                ELSE class_ts END AS new_ts
    FROM interpreted_rows r
    JOIN held USING (snapshot_date)
    LEFT JOIN class_date_suggestions s
        ON (r.snapshot_date, r.teacher, r.class_type, r.class_date, r.start_time)
        IS NOT DISTINCT FROM (s.snapshot_date, s.teacher, s.class_type, s.class_date, s.start_time)
    LEFT JOIN (
        SELECT teacher AS clean_name, min(roster_name) AS suggested_name FROM alias_suggestions
        GROUP BY teacher HAVING count(*) = 1
    ) USING (clean_name)
    WHERE r.teacher IS NOT NULL AND r.class_type IS DISTINCT FROM 'Staff Appointment'
),
mended_roster AS (
    SELECT roster_month, roster_name AS new_name,
           coalesce(suggested_area, r.teacher_area) AS teacher_area
    FROM roster r LEFT JOIN area_label_suggestions s
        ON (r.teacher_area, r.teacher_center) IS NOT DISTINCT FROM (s.teacher_area, s.teacher_center)
),
mended_sessions AS (
    SELECT DISTINCT snapshot_date, roster_month, teacher, class_type, new_date, start_time, new_name,
           new_name || strftime(new_ts, ' %d %b %Y ') || start_time || ' ' || class_type AS session_id
    FROM mended_rows
),
details AS (
    SELECT false AS mended, snapshot_date, teacher, teacher_area
    FROM area_detail SEMI JOIN held USING (snapshot_date)
    UNION ALL
    SELECT true, snapshot_date, new_name, teacher_area
    FROM mended_sessions
    ANTI JOIN excluded_sessions USING (session_id)
    LEFT JOIN mended_roster USING (roster_month, new_name)
),
offending AS (
    SELECT mended, snapshot_date, IF(teacher_area IS NULL, 'unmapped', 'unrouted') AS fault,
           coalesce(teacher_area, teacher) AS subject
    FROM details ANTI JOIN area_routes ON area_label = teacher_area
    UNION ALL
    SELECT false, snapshot_date, 'bad_date', class_date FROM mended_rows
    WHERE class_date IS NOT NULL AND class_ts IS NULL
    UNION ALL
    SELECT true, snapshot_date, 'bad_date', new_date FROM mended_rows
    WHERE new_date IS NOT NULL AND new_ts IS NULL
)
SELECT snapshot_date, fault, subject, count(*) FILTER (NOT mended) AS rows_before,
       count(*) FILTER (mended) AS rows_after,
       max(rows_after) OVER (PARTITION BY snapshot_date) = 0 AS run_passes
FROM offending
GROUP BY snapshot_date, fault, subject
