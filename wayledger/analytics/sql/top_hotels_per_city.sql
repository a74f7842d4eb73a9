-- The three hotels with the highest revenue in each city of each province.
WITH hotel AS (
    SELECT * FROM hotel_review_feed
    WHERE hotel_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY line_no) = 1
),
earning AS (
    SELECT province, city, hotel_key, name, coalesce(sum(prices), 0)::DECIMAL(20, 2) AS revenue
    FROM hotel LEFT JOIN rooms USING (hotel_key) LEFT JOIN hotel_reservations USING (room_id)
    GROUP BY ALL
)
SELECT province, city, (row_number() OVER (town ORDER BY revenue DESC, hotel_key))::INTEGER AS place,
       hotel_key, name, revenue, 100 * revenue / nullif(sum(revenue) OVER town, 0) AS percentage
FROM earning
WHERE city IS NOT NULL
WINDOW town AS (PARTITION BY province, city)
QUALIFY place <= 3
