-- Average rating and revenue of each hotel that has a review.
WITH hotel AS (
    SELECT * FROM hotel_review_feed
    WHERE hotel_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY line_no) = 1
),
dated_line AS (
    SELECT *, CASE
        WHEN regexp_full_match(review_date, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z)?')
         AND review_date NOT LIKE '0000%'
        THEN try_cast(rtrim(review_date, 'Z') AS TIMESTAMP)
    END AS reviewed_at
    FROM hotel_review_feed
),
review AS (
    SELECT * FROM dated_line
    WHERE guest_id IS NOT NULL AND reviewed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_key, guest_id, reviewed_at ORDER BY line_no) = 1
)
SELECT hotel_key, name,
       (SELECT avg(round(review_rating, 1)) FROM review
        WHERE review.hotel_key = hotel.hotel_key AND abs(review_rating) < 9.95) AS avg_rating,
       (SELECT coalesce(sum(prices), 0) FROM hotel_reservations JOIN rooms USING (room_id)
        WHERE rooms.hotel_key = hotel.hotel_key)::DECIMAL(20, 2) AS total_revenue
FROM hotel
WHERE hotel_key IN (SELECT hotel_key FROM review)
ORDER BY total_revenue DESC
