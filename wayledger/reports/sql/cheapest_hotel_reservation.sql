-- The cheapest stay of one day and city.
WITH hotel AS (
    SELECT * FROM hotel_review_feed
    WHERE hotel_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY line_no) = 1
)
SELECT id AS reservation_id, name AS hotel_name, city, stay_date AS reservation_date, nights, prices,
       room_type
FROM hotel_reservations JOIN rooms USING (room_id) JOIN hotel USING (hotel_key)
WHERE stay_date = DATE '2021-05-10' AND city = 'Paola'
QUALIFY row_number() OVER (ORDER BY prices NULLS LAST, id) = 1
