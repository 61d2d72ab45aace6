SELECT snapshot_date, file_name,
       count(*) FILTER (delay = 0) AS on_time_rows,
       count(*) FILTER (delay > 0) AS late_rows,
       nullif(max(delay), 0)::INT AS max_delay_days
FROM (SELECT *, max(snapshot_date) OVER (ORDER BY src_order) - snapshot_date AS delay
    FROM raw_export)
GROUP BY ALL
