-- uses: tidied_names, parsed_dates
-- Every export row with its clean name, moment and age.
SELECT raw_export.*, tidy_name, branch_key, class_ts,
       coalesce(canonical_name, tidy_name) AS clean_name,
       canonical_name IS NOT NULL AS aliased,
       floor(date_diff('second', class_ts, snapshot_date::TIMESTAMP) / 86400)::BIGINT AS age_days
FROM raw_export
LEFT JOIN tidied_names ON spelling = teacher
LEFT JOIN teacher_aliases ON alias_name = tidy_name
LEFT JOIN parsed_dates USING (class_date)
