-- uses: clean_sessions
SELECT * EXCLUDE (row_no) FROM clean_sessions ANTI JOIN excluded_teachers USING (teacher)
