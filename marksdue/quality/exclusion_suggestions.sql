-- uses: interpreted_rows
WITH texts(list_name, is_entry, text) AS (
    SELECT 'teacher', true, teacher FROM excluded_teachers
    UNION SELECT 'session', true, session_id FROM excluded_sessions
    UNION SELECT 'teacher', false, clean_name FROM interpreted_rows
    UNION SELECT 'session', false,
                 clean_name || strftime(class_ts, ' %d %b %Y ') || start_time || ' ' || class_type
          FROM interpreted_rows
),
keyed AS (
    SELECT *, regexp_replace(
               trim(regexp_replace(lower(text), '[\p{Z}\t-\r\x1c-\x1f\x{85}]+', ' ', 'g'), ' '),
               ' 0([0-9] [a-z]{3} [0-9]{4} )', ' \1', 'g') AS loose
    FROM texts
),
missing AS (
    SELECT list_name, text, loose FROM keyed GROUP BY ALL HAVING bool_and(is_entry)
),
known(name) AS (
    SELECT clean_name FROM interpreted_rows WHERE clean_name IS NOT NULL
    UNION SELECT roster_name FROM roster WHERE roster_name IS NOT NULL
),
cuts AS (
    SELECT teacher, unnest(range(1, length(teacher))) AS cut FROM excluded_teachers
    WHERE teacher NOT IN (FROM known)
),
halves AS (
    SELECT teacher, unnest([teacher[:cut], teacher[cut + 1:]]) AS half FROM cuts
    WHERE regexp_full_match(teacher[cut:cut + 1], '[^ ]\p{Lu}')
      AND teacher[:cut] IN (FROM known) AND teacher[cut + 1:] IN (FROM known)
)
SELECT list_name, missing.text AS entry, min(keyed.text) AS suggested_entry, 'spelling' AS slip
FROM missing JOIN keyed USING (list_name, loose)
WHERE NOT is_entry
GROUP BY ALL
UNION SELECT 'teacher', teacher, half, 'run_together' FROM halves
