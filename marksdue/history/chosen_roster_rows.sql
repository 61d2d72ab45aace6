SELECT * FROM roster
WHERE roster_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY roster_name, roster_month
    ORDER BY teacher_area, teacher_center, teacher_position, teacher_working_days) = 1
