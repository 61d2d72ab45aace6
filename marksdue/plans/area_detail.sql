-- uses: numbered_sessions
-- The detail of every run, with its buckets.
SELECT numbered_sessions.*, bucket_name
FROM numbered_sessions
ANTI JOIN excluded_sessions USING (session_id)
LEFT JOIN area_routes ON area_label = teacher_area
