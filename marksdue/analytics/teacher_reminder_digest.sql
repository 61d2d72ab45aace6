-- uses: area_detail
SELECT snapshot_date, teacher, count(*) AS sessions, min(class_day) AS oldest_day,
       array_to_string(list_sort(list(line))[1:20], chr(10)) AS digest,
       greatest(count(*) - 20, 0) AS not_shown
FROM (
    SELECT DISTINCT snapshot_date, teacher, class_ts::DATE AS class_day,
           strftime(class_ts, '%Y-%m-%d ') || coalesce(start_time, '?') || ' '
               || coalesce(class_type, '?') AS line
    FROM area_detail ANTI JOIN excluded_teachers USING (teacher)
    WHERE class_ts < snapshot_date
)
GROUP BY ALL
