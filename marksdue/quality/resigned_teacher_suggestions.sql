-- uses: session_ledger_merge
SELECT *, teacher IN (SELECT teacher FROM excluded_teachers) AS already_excluded
FROM (
    SELECT *, ((SELECT max(snapshot_date) FROM calendar) - greatest(last_class, last_cleared))::INT
           AS idle_days
    FROM (
        SELECT teacher, count(*) - count(cleared_on) AS open_sessions,
               max(class_day) AS last_class, max(cleared_on) AS last_cleared
        FROM session_ledger_merge
        GROUP BY teacher
    )
)
WHERE open_sessions > 0 AND idle_days > 42
