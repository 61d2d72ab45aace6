-- Every date text of the exports with the moment it names, null if it is unreadable.
SELECT class_date,
       CASE WHEN regexp_full_match(class_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND class_date[1:4] BETWEEN '1678' AND '2261'
            THEN try_cast(class_date AS TIMESTAMP) END AS class_ts
FROM (SELECT DISTINCT class_date FROM raw_export)
