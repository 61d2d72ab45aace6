-- uses: chosen_roster_rows
SELECT roster_name, min(roster_month) OVER (PARTITION BY roster_name) AS first_month,
       roster_month AS last_month, teacher_position, teacher_center, teacher_area,
       teacher_working_days,
       roster_month = (SELECT max(roster_month) FROM roster) AS active
FROM chosen_roster_rows
QUALIFY roster_month = max(roster_month) OVER (PARTITION BY roster_name)
