-- uses: monthly_backlog
SELECT DISTINCT snapshot_date, month_end, month_label, month_no FROM monthly_backlog
