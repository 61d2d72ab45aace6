-- uses: csv_records
WITH lines AS (
    SELECT file_id, record_no,
           nullif(cells[list_position(header, 'Teacher')], '') AS teacher,
           nullif(cells[list_position(header, 'Class Type')], '') AS class_type,
           nullif(cells[list_position(header, 'Date')], '') AS class_date,
           nullif(cells[list_position(header, 'Start Time')], '') AS start_time,
           nullif(cells[list_position(header, 'Level / Unit')], '') AS level_unit,
           nullif(cells[list_position(header, 'First Name')], '') AS first_name,
           nullif(cells[list_position(header, 'Last Name')], '') AS last_name,
           nullif(cells[list_position(header, 'Code')], '') AS code,
           nullif(cells[list_position(header, 'Service Type')], '') AS service_type,
           nullif(cells[list_position(header, 'Center Name')], '') AS center_name
    FROM csv_records
    JOIN (SELECT file_id, cells AS header FROM csv_records WHERE record_no = 2) USING (file_id)
    WHERE record_no > 2
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record_no) AS line_no,
       site_id, snapshot_date, lines.* EXCLUDE (file_id, record_no)
FROM lines JOIN export_files USING (file_id)
WHERE coalesce(teacher, class_type, class_date, start_time, level_unit, first_name, last_name,
               code, service_type, center_name) IS NOT NULL
