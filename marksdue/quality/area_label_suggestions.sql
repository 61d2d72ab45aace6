WITH postings AS (
    SELECT teacher_area, teacher_center, count(*) AS roster_rows,
           teacher_area IN (SELECT area_label FROM area_routes) AS routed
    FROM roster
    WHERE teacher_area IS NOT NULL
    GROUP BY teacher_area, teacher_center
),
guesses AS (
    SELECT *,
           (SELECT min(area_label) FROM area_routes
            WHERE regexp_replace(lower(area_label), '[^\p{L}\p{N}]', '', 'g')
                = regexp_replace(lower(teacher_area), '[^\p{L}\p{N}]', '', 'g')) AS alike,
           (SELECT others.teacher_area FROM postings others
            WHERE others.routed AND others.teacher_center = postings.teacher_center
            ORDER BY others.roster_rows DESC, others.teacher_area LIMIT 1) AS usual
    FROM postings
    WHERE NOT routed
)
SELECT teacher_area, teacher_center, roster_rows, coalesce(alike, usual) AS suggested_area,
       CASE WHEN alike IS NOT NULL THEN 'spelling' WHEN usual IS NOT NULL THEN 'center' END AS basis
FROM guesses
