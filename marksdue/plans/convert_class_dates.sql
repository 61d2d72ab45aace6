WITH formats(format_no, date_format) AS (
    VALUES (0, 'yyyy-MM-dd'), (1, 'd MMM yyyy'), (2, 'MM/dd/yyyy'), (3, 'dd/MM/yyyy')
),
texts AS (
    SELECT snapshot_date, class_date AS date_text, count(*) AS export_rows,
           regexp_extract(class_date, ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS clock,
           class_date[:length(class_date) - length(clock)] AS day_text
    FROM raw_export GROUP BY snapshot_date, class_date
),
readings AS (
    SELECT *, [try_strptime(day_text, '%Y-%m-%d'), try_strptime(day_text, '%-d %b %Y'),
               try_strptime(day_text, '%m/%d/%Y'), try_strptime(day_text, '%d/%m/%Y')
              ][format_no + 1] AS moment
    FROM texts, formats
    WHERE year(moment) BETWEEN 1678 AND 2261
      AND day_text = [strftime(moment, '%Y-%m-%d'), strftime(moment, '%-d %b %Y'),
                      strftime(moment, '%m/%d/%Y'), strftime(moment, '%d/%m/%Y')][format_no + 1]
),
chosen AS (
    SELECT snapshot_date, date_format FROM readings GROUP BY snapshot_date, format_no, date_format
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date ORDER BY sum(export_rows) DESC, format_no
    ) = 1
)
SELECT src_order, snapshot_date, date_text, date_format,
       coalesce(strftime(moment, '%Y-%m-%d') || clock, date_text) AS class_date,
       moment IS NOT NULL AS readable
FROM (SELECT src_order, snapshot_date, class_date AS date_text FROM raw_export)
LEFT JOIN chosen USING (snapshot_date)
LEFT JOIN readings USING (snapshot_date, date_format, date_text)
