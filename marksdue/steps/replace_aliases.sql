-- uses: canonical_names
SELECT DISTINCT tidy_name, teacher, aliased FROM canonical_names
