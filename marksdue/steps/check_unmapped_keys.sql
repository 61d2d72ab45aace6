-- uses: area_detail
SELECT DISTINCT roster_month, teacher FROM area_detail WHERE teacher_area IS NULL
