-- uses: tidied_names
WITH RECURSIVE names AS (
    SELECT tidy_name, list_sort(string_split(tidy_name, ' ')) AS words,
           count(roster_name) > 0 AS in_roster
    FROM tidied_names LEFT JOIN roster ON roster_name = spelling
    WHERE tidy_name <> ''
    GROUP BY tidy_name
),
aliased(one, other) AS (
    SELECT a.tidy_name, c.tidy_name
    FROM teacher_aliases
    JOIN tidied_names a ON a.spelling = alias_name
    JOIN tidied_names c ON c.spelling = canonical_name
    WHERE a.tidy_name <> '' AND c.tidy_name <> ''
),
links AS (
    SELECT one, other FROM aliased
    UNION SELECT other, one FROM aliased
    UNION SELECT a.tidy_name, b.tidy_name FROM names a JOIN names b USING (words)
),
reach(origin, member) AS (
    SELECT tidy_name, tidy_name FROM names
    UNION
    SELECT origin, other FROM reach JOIN links ON one = member
)
SELECT origin AS tidy_name, min(member) AS cluster_name, count(*) AS cluster_size,
       count(*) FILTER (in_roster) AS roster_names
FROM reach JOIN names ON names.tidy_name = member
GROUP BY origin
