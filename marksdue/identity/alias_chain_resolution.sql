WITH RECURSIVE moves AS (SELECT * FROM teacher_aliases WHERE alias_name <> canonical_name),
walk(alias_name, reached, visited) AS (
    SELECT alias_name, alias_name, [alias_name] FROM teacher_aliases
    UNION ALL
    SELECT walk.alias_name, canonical_name, list_append(visited, canonical_name)
    FROM walk JOIN moves ON moves.alias_name = reached
    WHERE NOT list_contains(visited, canonical_name)
)
SELECT alias_name, reached AS final_name, (len(visited) - 1)::INT AS hops,
       reached IS NULL AS in_loop
FROM teacher_aliases
LEFT JOIN (FROM walk WHERE reached NOT IN (SELECT alias_name FROM moves)) USING (alias_name)
