-- uses: interpreted_rows, dedup_keep_first
SELECT src_order,
       clean_name || strftime(class_ts, ' %d %b %Y ') || start_time || ' '
           || class_type AS session_id
FROM interpreted_rows SEMI JOIN dedup_keep_first USING (src_order)
