-- uses: session_ledger_merge
SELECT teacher, class_day, start_time, class_type, first_seen,
       min(snapshot_date) AS first_missed, count(*) AS missed_snapshots,
       (first_seen - class_day)::INT AS days_late
FROM session_ledger_merge JOIN calendar ON class_day < snapshot_date AND snapshot_date < first_seen
GROUP BY ALL
