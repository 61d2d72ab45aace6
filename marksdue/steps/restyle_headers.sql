SELECT roster_month AS "Roster Month", roster_name AS "Roster Name",
       teacher_position AS "Teacher Position", teacher_center AS "Teacher Center",
       teacher_area AS "Teacher Area", teacher_working_days AS "Teacher Working Days",
       teacher_note_1 AS "Teacher Note 1", teacher_note_2 AS "Teacher Note 2"
FROM roster
