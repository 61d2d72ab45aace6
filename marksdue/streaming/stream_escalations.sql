-- uses: sightings
SELECT teacher, class_day, start_time, class_type,
       row_number() OVER (
           PARTITION BY teacher, class_day, start_time, class_type ORDER BY snapshot_date
       )::INT AS threshold,
       CASE threshold WHEN 2 THEN 'remind' WHEN 4 THEN 'warn' WHEN 8 THEN 'escalate' END
           AS escalation
FROM sightings
WHERE snapshot_date > class_day
QUALIFY threshold IN (2, 4, 8)
