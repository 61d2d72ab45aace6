WITH files AS (
    SELECT snapshot_date, file_name, count(*) AS export_rows, min(src_order) AS first_row,
           list_sort(list([teacher, class_type, class_date, start_time, level_unit, first_name,
                           last_name, code, service_type, center_name])) AS content
    FROM raw_export
    GROUP BY ALL
),
expected AS (
    SELECT snapshot_date, true AS is_expected,
           unnest(['Pending List.xls', 'Pending List (1).xls', 'Pending List (2).xls',
               'Pending List (3).xls']) AS file_name
    FROM (SELECT snapshot_date FROM report_runs UNION SELECT snapshot_date FROM raw_export)
)
SELECT snapshot_date, file_name,
       CASE WHEN export_rows IS NULL THEN 'missing'
           WHEN is_expected THEN 'ok' ELSE 'unexpected' END AS status,
       coalesce(export_rows, 0) AS export_rows,
       nullif(original, file_name) AS copy_of
FROM (
    SELECT *, first(file_name)
           OVER (PARTITION BY snapshot_date, content ORDER BY first_row) AS original
    FROM files
) FULL JOIN expected USING (snapshot_date, file_name)
