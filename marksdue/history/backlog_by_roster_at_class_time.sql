-- uses: session_ledger_merge, chosen_roster_rows
SELECT teacher, class_day, start_time, class_type, roster_month, teacher_center, teacher_area
FROM session_ledger_merge
LEFT JOIN chosen_roster_rows
    ON roster_name = teacher AND roster_month <= strftime(class_day, '%Y-%m')
QUALIFY row_number()
    OVER (PARTITION BY teacher, class_day, start_time, class_type ORDER BY roster_month DESC) = 1
