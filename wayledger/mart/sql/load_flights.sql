-- The legs with valid times, fitting texts and a passenger that is known or not given.
SELECT flight_id, flight AS flight_no, passenger_id, plane_id, departure,
       destination_city AS destination, flight_date AS date, take_off, landing, duration
FROM flight_feed
WHERE (passenger_id IS NULL OR passenger_id IN (SELECT guest_id FROM guests))
  AND (take_off IS NULL OR regexp_full_match(take_off, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))
  AND (landing IS NULL OR regexp_full_match(landing, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))
  AND coalesce(length(flight), 0) <= 20
  AND coalesce(length(departure), 0) <= 100
  AND coalesce(length(destination_city), 0) <= 100
