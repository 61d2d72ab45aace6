-- uses: interpreted_rows
SELECT snapshot_date, class_date, count(*) AS export_rows, class_ts,
       strftime(class_ts, '%d %b %Y') AS day_label,
       strftime(class_ts, '%b %Y') AS month_label,
       last_day(class_ts) AS month_end,
       age_days,
       coalesce(age_days <= 365, false) AS in_lookback
FROM interpreted_rows
WHERE class_date IS NOT NULL
GROUP BY ALL
