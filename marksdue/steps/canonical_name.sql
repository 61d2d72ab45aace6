-- uses: interpreted_rows, dedup_keep_first
SELECT src_order, r.teacher AS raw_teacher, clean_name AS teacher
FROM interpreted_rows r SEMI JOIN dedup_keep_first USING (src_order)
