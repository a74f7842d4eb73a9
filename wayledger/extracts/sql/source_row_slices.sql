-- Flights 1 to 50 and rentals 49 to 100.
SELECT 'flight_feed' AS table_name, row_number() OVER (ORDER BY flight_id) AS row_position,
       flight_id AS row_id, passenger_id AS guest_id, flight_date AS date
FROM flight_feed
QUALIFY row_position <= 50
UNION ALL
SELECT 'rent_reservations', row_number() OVER (ORDER BY id) AS row_position, id, guest_id, rent_date
FROM rent_reservations
QUALIFY row_position BETWEEN 49 AND 100
