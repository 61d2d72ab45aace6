-- uses: listings
SELECT snapshot_date, class_type, percentile, export_rows,
       ages[(percentile * export_rows + 99) // 100] AS age_days
FROM (
    SELECT snapshot_date, class_type, unnest([50, 90, 99]) AS percentile,
           count(*) AS export_rows, list_sort(list(age_days)) AS ages
    FROM listings
    GROUP BY snapshot_date, class_type
)
