-- Every spelling in any table, with its tidy name and its key in the branch report.
WITH spellings(spelling) AS (
    SELECT teacher FROM raw_export
    UNION SELECT roster_name FROM roster
    UNION SELECT teacher FROM branch_roster
    UNION SELECT alias_name FROM teacher_aliases
    UNION SELECT canonical_name FROM teacher_aliases
),
titled AS (
    SELECT spelling,
           '[\p{Z}\t-\r\x1c-\x1f\x{85}]+' AS spaces,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(spelling, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
               lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS title
    FROM spellings
    WHERE spelling IS NOT NULL
)
SELECT spelling, title,
       trim(regexp_replace(regexp_replace(title, '\(.+\)', '', 'g'), spaces, ' ', 'g'), ' ')
           AS tidy_name,
       regexp_replace(title, '^' || spaces || '|' || spaces || '$', '', 'g') AS branch_key
FROM titled
