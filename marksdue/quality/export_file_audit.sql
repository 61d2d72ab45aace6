-- uses: ingest_export_files
WITH headers AS (
    SELECT file_id,
           ['Teacher', 'Class Type', 'Date', 'Start Time', 'Level / Unit', 'First Name',
            'Last Name', 'Code', 'Service Type', 'Center Name'] AS known,
           (SELECT count(*)
               FROM ingest_export_files i WHERE i.file_id = csv_records.file_id) AS data_rows,
           list_sort(list_filter(known, lambda name: NOT list_contains(cells, name))) AS missing,
           list_sort(list_distinct(list_filter(cells,
               lambda name: name <> '' AND NOT list_contains(known, name)))) AS extra,
           coalesce(array_to_string(missing, '|'), '') AS missing_headers,
           coalesce(array_to_string(extra, '|'), '') AS extra_headers
    FROM csv_records
    WHERE record_no = 2
)
SELECT file_id, file_name,
       CASE WHEN NOT starts_with(file_name, 'Pending') OR contains(file_name, '/') THEN 'ignored'
            WHEN data_rows IS NULL THEN 'no_header'
            WHEN missing_headers <> '' THEN 'missing_columns'
            WHEN data_rows = 0 THEN 'no_rows'
            ELSE 'ok' END AS status,
       data_rows, missing_headers, extra_headers
FROM export_files LEFT JOIN headers USING (file_id)
