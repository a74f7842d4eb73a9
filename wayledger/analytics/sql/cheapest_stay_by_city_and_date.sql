-- The cheapest stay of each city and day.
WITH hotel AS (
    SELECT * FROM hotel_review_feed
    WHERE hotel_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY line_no) = 1
)
SELECT city, stay_date, id AS stay_id, name AS hotel_name, nights, prices, room_type,
       count(*) OVER (PARTITION BY city, stay_date) AS candidates
FROM hotel_reservations JOIN rooms USING (room_id) JOIN hotel USING (hotel_key)
WHERE city IS NOT NULL AND stay_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, stay_date ORDER BY prices NULLS LAST, id) = 1
