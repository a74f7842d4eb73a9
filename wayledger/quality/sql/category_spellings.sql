-- The category values that differ only in case or outer spaces from a more common one.
WITH value(table_name, column_name, spelling) AS (
    SELECT 'user_loyalty', 'loyalty_group', loyalty_group FROM user_loyalty
    UNION ALL SELECT 'all_reserve', 'pay_method', pay_method FROM all_reserve
    UNION ALL SELECT 'hotel_review_feed', 'city', city FROM hotel_review_feed
    UNION ALL SELECT 'rooms', 'room_type', room_type FROM rooms
    UNION ALL SELECT 'vehicle_listings', 'manufacturer', manufacturer FROM vehicle_listings
    UNION ALL SELECT 'vehicle_listings', 'model', model FROM vehicle_listings
    UNION ALL SELECT 'company_addresses', 'state', state FROM company_addresses
    UNION ALL SELECT 'rent_reservations', 'reviews', reviews FROM rent_reservations
    UNION ALL SELECT 'flight_feed', 'airline', airline FROM flight_feed
    UNION ALL SELECT 'flight_feed', 'departure', departure FROM flight_feed
    UNION ALL SELECT 'flight_feed', 'destination_city', destination_city FROM flight_feed
    UNION ALL SELECT 'ticket_prices', 'classes', classes FROM ticket_prices
    UNION ALL SELECT 'flight_reviews', 'reviews', reviews FROM flight_reviews
),
counted AS (SELECT *, count(*) AS row_count FROM value WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT *, first_value(spelling) OVER (
    PARTITION BY table_name, column_name,
                 translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY row_count DESC, spelling
) AS usual_spelling
FROM counted
QUALIFY spelling <> usual_spelling
