-- uses: session_ledger_merge
SELECT teacher, sessions, cleared,
       waits[(cleared + 1) // 2]::INT AS median_days,
       waits[(9 * cleared + 9) // 10]::INT AS p90_days,
       len(list_filter(waits, lambda wait: wait <= 14)) / cleared AS share_within_14
FROM (
    SELECT teacher, count(*) AS sessions, count(cleared_on) AS cleared,
           list_sort(list(greatest(cleared_on - class_day, 0))
               FILTER (cleared_on IS NOT NULL)) AS waits
    FROM session_ledger_merge
    GROUP BY teacher
)
