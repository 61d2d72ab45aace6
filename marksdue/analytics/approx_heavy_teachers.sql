-- uses: interpreted_rows
SELECT center_name, clean_name AS teacher,
       (sum(count(*)) OVER (PARTITION BY center_name))::BIGINT AS center_rows,
       count(*) AS teacher_rows
FROM interpreted_rows
WHERE clean_name IS NOT NULL AND center_name IS NOT NULL
GROUP BY center_name, clean_name
QUALIFY 10 * teacher_rows >= center_rows
