-- uses: tidied_names
SELECT teacher, count(*) AS export_rows, title AS rewritten
FROM raw_export JOIN tidied_names ON spelling = teacher
GROUP BY ALL
