SELECT teacher, count(*) AS export_rows,
       regexp_replace(teacher, '[\p{Z}\t-\r\x1c-\x1f\x{85}]+', ' ', 'g') AS rewritten
FROM raw_export
WHERE teacher IS NOT NULL
GROUP BY teacher
