SELECT snapshot_date,
       row_number() OVER in_order AS snapshot_no,
       lag(snapshot_date) OVER in_order AS previous_date,
       lead(snapshot_date) OVER in_order AS next_date
FROM (SELECT DISTINCT snapshot_date FROM raw_export)
WINDOW in_order AS (ORDER BY snapshot_date)
