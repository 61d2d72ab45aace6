-- uses: interpreted_rows
WITH judged AS (
    SELECT *,
           [teacher, class_type, class_date, start_time, level_unit, first_name, last_name, code,
            service_type, center_name] AS content,
           row_number() OVER (PARTITION BY snapshot_date, content ORDER BY src_order) > 1
               AS repeated
    FROM interpreted_rows
),
broken AS (
    SELECT src_order,
           unnest(CASE WHEN list_count(content) = 0 THEN ['blank_row'] ELSE [
               CASE WHEN teacher IS NULL OR tidy_name = '' THEN 'no_teacher' END,
               CASE WHEN class_type IS NULL THEN 'no_class_type' END,
               CASE WHEN class_date IS NULL THEN 'no_date'
                   WHEN class_ts IS NULL THEN 'bad_date' END,
               CASE WHEN regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d') IS NOT TRUE
                    THEN 'bad_start_time' END,
               CASE WHEN repeated THEN 'repeated_row' END] END) AS rule_name,
           snapshot_date
    FROM judged
)
SELECT * FROM broken WHERE rule_name IS NOT NULL
