-- Flights, planes, tickets and review scores per airline.
WITH review AS (
    SELECT flight_id,
       CASE reviews WHEN 'Great experience!' THEN 5 WHEN 'Good service' THEN 4
                    WHEN 'Average' THEN 3 WHEN 'Poor experience' THEN 1 END AS score
    FROM flight_reviews
    WHERE passenger_id IS NOT NULL AND review_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id, passenger_id, review_date ORDER BY review_id) = 1
),
fact AS (
    SELECT 'leg' AS kind, flight_id FROM flight_feed
    UNION ALL BY NAME SELECT 'ticket' AS kind, flight_id, prices FROM ticket_prices
    UNION ALL BY NAME SELECT 'review' AS kind, flight_id, score FROM review
)
SELECT airline, count(*) FILTER (kind = 'leg') AS flights, count(DISTINCT plane_id) AS planes,
       count(*) FILTER (kind = 'ticket') AS tickets, coalesce(sum(prices), 0)::DECIMAL(20, 2) AS revenue,
       count(score) AS rated, avg(score) AS avg_rating
FROM fact JOIN flight_feed USING (flight_id)
GROUP BY airline
