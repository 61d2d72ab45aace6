-- Every record of every CSV export as a list of cells. Record 1 is the banner and 2 the header.
WITH files AS (
    SELECT file_id, regexp_extract_all(
               regexp_replace(file_text, '^\x{FEFF}', '')
                   || CASE WHEN ends_with(file_text, chr(10)) THEN '' ELSE chr(10) END,
               '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS records
    FROM export_files
    WHERE starts_with(file_name, 'Pending') AND NOT contains(file_name, '/')
)
SELECT file_id, record_no,
       list_transform(
           regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
           lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
       ) AS cells
FROM (SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM files)
