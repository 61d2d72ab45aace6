-- uses: session_ledger_merge
WITH outcomes AS (
    SELECT class_type,
           (coalesce(cleared_on, (SELECT max(snapshot_date) FROM calendar)) - first_seen)::INT
               AS days_open,
           count(cleared_on) AS cleared, count(*) - count(cleared_on) AS censored
    FROM session_ledger_merge
    WHERE first_seen > (SELECT min(snapshot_date) FROM calendar)
    GROUP BY 1, 2
)
SELECT *, product(1 - cleared / at_risk)
       OVER (PARTITION BY class_type ORDER BY days_open) AS still_open
FROM (
    SELECT class_type, days_open,
           (SELECT sum(cleared + censored) FROM outcomes later
            WHERE later.class_type = o.class_type
                AND later.days_open >= o.days_open)::BIGINT AS at_risk,
           cleared, censored
    FROM outcomes o
)
