-- uses: chosen_roster_rows
WITH months AS (
    SELECT roster_month, lag(roster_month) OVER (ORDER BY roster_month) AS month_before
    FROM (SELECT DISTINCT roster_month FROM roster)
),
steps AS (
    SELECT *,
           lag([roster_month, teacher_position, teacher_center, teacher_area])
               OVER (PARTITION BY roster_name ORDER BY roster_month)
           IS DISTINCT FROM [month_before, teacher_position, teacher_center, teacher_area] AS starts
    FROM chosen_roster_rows JOIN months USING (roster_month)
)
SELECT roster_name, min(roster_month) AS valid_from, max(roster_month) AS valid_to, version_no,
       teacher_position, teacher_center, teacher_area,
       max(roster_month) = (SELECT max(roster_month) FROM roster) AS is_current
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY roster_name ORDER BY roster_month)::INT
           AS version_no
    FROM steps
)
GROUP BY roster_name, version_no, teacher_position, teacher_center, teacher_area
