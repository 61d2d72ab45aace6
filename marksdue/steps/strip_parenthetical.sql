SELECT teacher, count(*) AS export_rows, regexp_replace(teacher, '\(.+\)', '', 'g') AS rewritten
FROM raw_export
WHERE teacher IS NOT NULL
GROUP BY teacher
