-- Take-offs, landings and legs in the air, with every leg tested against every minute.
WITH leg AS (
    SELECT if(regexp_full_match(take_off, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'), take_off[:5], NULL) AS up,
           if(regexp_full_match(landing, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'), landing[:5], NULL) AS down
    FROM flight_feed
),
clock AS (SELECT printf('%02d:%02d', range // 60, range % 60) AS minute FROM range(1440))
SELECT minute || ':00' AS clock_time,
       (SELECT count(*) FROM leg WHERE up = minute) AS take_offs,
       (SELECT count(*) FROM leg WHERE down = minute) AS landings,
       (SELECT count(*) FROM leg
        WHERE (up <= minute AND minute < down) OR (down < up AND (up <= minute OR minute < down))) AS airborne
FROM clock
