-- uses: interpreted_rows
WITH unknown_names AS (
    SELECT DISTINCT clean_name AS teacher
    FROM interpreted_rows ANTI JOIN roster ON roster_name = clean_name
    WHERE clean_name <> ''
),
-- DuckDB measures edits in bytes, so each pair's characters are first mapped to single bytes.
pairs AS (
    SELECT teacher, roster_name,
           list_distinct(regexp_extract_all(teacher, '[^ ]+')) AS typed,
           list_distinct(regexp_extract_all(roster_name, '[^ ]+')) AS listed,
           array_to_string(list_distinct(regexp_extract_all(teacher || roster_name, '(?s).')), '')
               AS alphabet,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM unknown_names
    JOIN (SELECT DISTINCT roster_name FROM roster) ON teacher <> roster_name
),
matches AS (
    SELECT teacher, roster_name,
           levenshtein(translate(teacher, alphabet, bytes),
               translate(roster_name, alphabet, bytes))::INT AS distance,
           CASE WHEN list_sort(typed) = list_sort(listed) THEN 1
                WHEN distance <= 2 THEN 2
                WHEN len(typed) >= 2 AND list_has_all(listed, typed)
                  OR len(listed) >= 2 AND list_has_all(typed, listed) THEN 3 END AS kind_no
    FROM pairs
)
SELECT teacher, roster_name, ['same_words', 'spelling', 'contained'][kind_no] AS match_kind,
       distance,
       row_number() OVER (PARTITION BY teacher ORDER BY kind_no, distance, roster_name)::INT
           AS suggestion_no
FROM matches
WHERE kind_no IS NOT NULL
