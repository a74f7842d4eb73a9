-- The shortest of all journeys between two cities; none needs more legs than there are cities.
WITH RECURSIVE route AS (
    SELECT DISTINCT departure, destination_city FROM flight_feed
    WHERE departure <> '' AND destination_city <> '' AND departure <> destination_city
),
journey(origin, destination, legs, first_stop) AS (
    SELECT departure, destination_city, 1, destination_city FROM route
    UNION
    SELECT origin, destination_city, legs + 1, first_stop
    FROM journey JOIN route ON destination = departure
    WHERE legs < (SELECT count(DISTINCT departure) FROM route)
)
SELECT * FROM journey
WHERE origin <> destination
QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY legs, first_stop) = 1
