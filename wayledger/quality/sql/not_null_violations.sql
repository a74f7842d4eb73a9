-- Nulls and blank texts in the required source columns.
WITH required(table_name, column_name, texts) AS (
    SELECT 'guests', 'phone', list(phone::VARCHAR) FROM guests
    UNION ALL SELECT 'hotel_reservations', 'reservation_id', list(reservation_id::VARCHAR) FROM hotel_reservations
    UNION ALL SELECT 'rent_reservations', 'reservation_id', list(reservation_id::VARCHAR) FROM rent_reservations
    UNION ALL SELECT 'ticket_prices', 'reservation_id', list(reservation_id::VARCHAR) FROM ticket_prices
    UNION ALL SELECT 'hotel_review_feed', 'hotel_key', list(hotel_key::VARCHAR) FROM hotel_review_feed
    UNION ALL SELECT 'hotel_review_feed', 'guest_id', list(guest_id::VARCHAR) FROM hotel_review_feed
    UNION ALL SELECT 'hotel_review_feed', 'review_date', list(review_date::VARCHAR) FROM hotel_review_feed
    UNION ALL SELECT 'flight_reviews', 'flight_id', list(flight_id::VARCHAR) FROM flight_reviews
    UNION ALL SELECT 'flight_reviews', 'passenger_id', list(passenger_id::VARCHAR) FROM flight_reviews
    UNION ALL SELECT 'flight_reviews', 'review_date', list(review_date::VARCHAR) FROM flight_reviews
)
SELECT table_name, column_name, coalesce(len(texts), 0) AS total_rows,
       coalesce(len([text FOR text IN texts IF text IS NULL]), 0) AS null_rows,
       coalesce(len([text FOR text IN texts IF trim(text, ' ') = '']), 0) AS blank_rows
FROM required
