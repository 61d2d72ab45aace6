-- uses: interpreted_rows
SELECT r.teacher AS raw_teacher, tidy_name, clean_name AS teacher, aliased, count(*) AS export_rows
FROM interpreted_rows r
WHERE r.teacher IS NOT NULL
GROUP BY ALL
