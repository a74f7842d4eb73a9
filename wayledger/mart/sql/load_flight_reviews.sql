-- The first review per known flight, known passenger and day, with its score.
SELECT flight_id, passenger_id, review_date AS date, reviews,
       CASE reviews WHEN 'Great experience!' THEN 5 WHEN 'Good service' THEN 4
                    WHEN 'Average' THEN 3 WHEN 'Poor experience' THEN 1 END::DECIMAL(2, 1) AS rating_score
FROM flight_reviews
WHERE review_date IS NOT NULL
  AND flight_id IN (SELECT flight_id FROM flight_feed)
  AND passenger_id IN (SELECT guest_id FROM guests)
QUALIFY row_number() OVER (PARTITION BY flight_id, passenger_id, review_date ORDER BY review_id) = 1
