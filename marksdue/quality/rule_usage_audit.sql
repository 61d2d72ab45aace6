-- uses: area_detail
WITH entries(list_name, entry, times_listed) AS (
    SELECT 'alias', alias_name, count(*) FROM teacher_aliases GROUP BY 2
    UNION ALL SELECT 'teacher', teacher, count(*) FROM excluded_teachers GROUP BY 2
    UNION ALL SELECT 'session', session_id, count(*) FROM excluded_sessions GROUP BY 2
),
matchable(list_name, entry, snapshot_date) AS (
    SELECT 'alias', tidy_name, snapshot_date FROM interpreted_rows
    UNION ALL SELECT 'teacher', teacher, snapshot_date FROM area_detail
    UNION ALL SELECT 'session', session_id, snapshot_date FROM numbered_sessions
)
SELECT list_name, entry, times_listed, count(snapshot_date) AS hits, max(snapshot_date) AS last_hit
FROM entries LEFT JOIN matchable USING (list_name, entry)
GROUP BY ALL
