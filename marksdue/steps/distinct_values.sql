-- uses: area_detail
SELECT DISTINCT teacher FROM area_detail
