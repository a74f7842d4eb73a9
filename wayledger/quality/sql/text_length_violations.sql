-- Source texts that are longer than their column in the mart.
WITH measured(table_name, column_name, row_id, max_length, actual_length) AS (
    SELECT 'guests', 'username', guest_id, 50, length(username) FROM guests
    UNION ALL SELECT 'guests', 'first_name', guest_id, 50, length(first_name) FROM guests
    UNION ALL SELECT 'guests', 'last_name', guest_id, 50, length(last_name) FROM guests
    UNION ALL SELECT 'guests', 'nationality', guest_id, 50, length(nationality) FROM guests
    UNION ALL SELECT 'guests', 'gender', guest_id, 10, length(gender) FROM guests
    UNION ALL SELECT 'guests', 'email', guest_id, 100, length(email) FROM guests
    UNION ALL SELECT 'guests', 'phone', guest_id, 20, length(phone) FROM guests
    UNION ALL SELECT 'user_loyalty', 'loyalty_group', guest_id, 50, length(loyalty_group) FROM user_loyalty
    UNION ALL SELECT 'all_reserve', 'pay_method', reservation_id, 20, length(pay_method) FROM all_reserve
    UNION ALL SELECT 'hotel_review_feed', 'name', line_no, 100, length(name) FROM hotel_review_feed
    UNION ALL SELECT 'hotel_review_feed', 'address', line_no, 100, length(address) FROM hotel_review_feed
    UNION ALL SELECT 'hotel_review_feed', 'city', line_no, 50, length(city) FROM hotel_review_feed
    UNION ALL SELECT 'hotel_review_feed', 'province', line_no, 50, length(province) FROM hotel_review_feed
    UNION ALL SELECT 'hotel_review_feed', 'country', line_no, 50, length(country) FROM hotel_review_feed
    UNION ALL SELECT 'hotel_review_feed', 'postal_code', line_no, 10, length(postal_code) FROM hotel_review_feed
    UNION ALL SELECT 'rooms', 'room_type', room_id, 50, length(room_type) FROM rooms
    UNION ALL SELECT 'vehicle_listings', 'manufacturer', line_no, 255, length(manufacturer) FROM vehicle_listings
    UNION ALL SELECT 'vehicle_listings', 'model', line_no, 255, length(model) FROM vehicle_listings
    UNION ALL SELECT 'vehicle_listings', 'car_condition', line_no, 255, length(car_condition) FROM vehicle_listings
    UNION ALL SELECT 'vehicle_listings', 'cylinders', line_no, 255, length(cylinders) FROM vehicle_listings
    UNION ALL SELECT 'vehicle_listings', 'fuel', line_no, 255, length(fuel) FROM vehicle_listings
    UNION ALL SELECT 'vehicle_listings', 'paint_color', line_no, 255, length(paint_color) FROM vehicle_listings
    UNION ALL SELECT 'vehicle_listings', 'body_type', line_no, 255, length(body_type) FROM vehicle_listings
    UNION ALL SELECT 'company_addresses', 'name', line_no, 100, length(name) FROM company_addresses
    UNION ALL SELECT 'company_addresses', 'address', line_no, 100, length(address) FROM company_addresses
    UNION ALL SELECT 'company_addresses', 'city', line_no, 50, length(city) FROM company_addresses
    UNION ALL SELECT 'company_addresses', 'state', line_no, 50, length(state) FROM company_addresses
    UNION ALL SELECT 'company_addresses', 'country', line_no, 50, length(country) FROM company_addresses
    UNION ALL SELECT 'company_addresses', 'zip', line_no, 10, length(zip) FROM company_addresses
    UNION ALL SELECT 'flight_feed', 'airline', flight_id, 100, length(airline) FROM flight_feed
    UNION ALL SELECT 'flight_feed', 'departure', flight_id, 100, length(departure) FROM flight_feed
    UNION ALL SELECT 'flight_feed', 'destination_city', flight_id, 100, length(destination_city) FROM flight_feed
    UNION ALL SELECT 'flight_feed', 'flight', flight_id, 20, length(flight) FROM flight_feed
    UNION ALL SELECT 'flight_feed', 'plane_type', flight_id, 50, length(plane_type) FROM flight_feed
    UNION ALL SELECT 'ticket_prices', 'classes', ticket_id, 50, length(classes) FROM ticket_prices
)
SELECT * REPLACE (actual_length::INTEGER AS actual_length) FROM measured WHERE actual_length > max_length
