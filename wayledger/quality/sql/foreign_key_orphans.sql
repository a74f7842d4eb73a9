-- Values that refer to no row of their parent source.
WITH child(table_name, column_name, parent_name, value) AS (
    SELECT 'user_loyalty', 'guest_id', 'guests', guest_id::VARCHAR FROM user_loyalty
    UNION ALL SELECT 'hotel_reservations', 'guest_id', 'guests', guest_id::VARCHAR FROM hotel_reservations
    UNION ALL SELECT 'rent_reservations', 'guest_id', 'guests', guest_id::VARCHAR FROM rent_reservations
    UNION ALL SELECT 'hotel_review_feed', 'guest_id', 'guests', guest_id::VARCHAR FROM hotel_review_feed
    UNION ALL SELECT 'flight_feed', 'passenger_id', 'guests', passenger_id::VARCHAR FROM flight_feed
    UNION ALL SELECT 'flight_reviews', 'passenger_id', 'guests', passenger_id::VARCHAR FROM flight_reviews
    UNION ALL SELECT 'hotel_reservations', 'reservation_id', 'all_reserve', reservation_id::VARCHAR FROM hotel_reservations
    UNION ALL SELECT 'rent_reservations', 'reservation_id', 'all_reserve', reservation_id::VARCHAR FROM rent_reservations
    UNION ALL SELECT 'ticket_prices', 'reservation_id', 'all_reserve', reservation_id::VARCHAR FROM ticket_prices
    UNION ALL SELECT 'hotel_reservations', 'room_id', 'rooms', room_id::VARCHAR FROM hotel_reservations
    UNION ALL SELECT 'rooms', 'hotel_key', 'hotel_review_feed', hotel_key::VARCHAR FROM rooms
    UNION ALL SELECT 'rent_reservations', 'car_id', 'vehicle_listings', car_id::VARCHAR FROM rent_reservations
    UNION ALL SELECT 'ticket_prices', 'flight_id', 'flight_feed', flight_id::VARCHAR FROM ticket_prices
    UNION ALL SELECT 'flight_reviews', 'flight_id', 'flight_feed', flight_id::VARCHAR FROM flight_reviews
),
parent(parent_name, value) AS (
    SELECT 'guests', guest_id::VARCHAR FROM guests
    UNION ALL SELECT 'all_reserve', reservation_id::VARCHAR FROM all_reserve
    UNION ALL SELECT 'rooms', room_id::VARCHAR FROM rooms
    UNION ALL SELECT 'hotel_review_feed', hotel_key::VARCHAR FROM hotel_review_feed
    UNION ALL SELECT 'vehicle_listings', listing_id::VARCHAR FROM vehicle_listings
    UNION ALL SELECT 'flight_feed', flight_id::VARCHAR FROM flight_feed
)
SELECT table_name, column_name, value AS missing_value, count(*) AS row_count
FROM child ANTI JOIN parent USING (parent_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
