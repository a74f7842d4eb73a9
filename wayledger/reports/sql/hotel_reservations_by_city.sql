-- All stays in the hotels of one city.
WITH hotel AS (
    SELECT * FROM hotel_review_feed
    WHERE hotel_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY line_no) = 1
)
SELECT name AS hotel_name, stay_date AS date, nights, prices AS price, room_type
FROM hotel_reservations JOIN rooms USING (room_id) JOIN hotel USING (hotel_key)
WHERE city = 'Perry'
