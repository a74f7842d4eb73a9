-- Stays, guests and revenue per year and city, province and overall.
WITH hotel AS (
    SELECT * FROM hotel_review_feed
    WHERE hotel_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY line_no) = 1
)
SELECT CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS level,
       year(stay_date)::INTEGER AS stay_year, province, city, count(*) AS stays,
       count(DISTINCT hotel_reservations.guest_id) AS guests,
       coalesce(sum(prices), 0)::DECIMAL(20, 2) AS revenue
FROM hotel_reservations JOIN rooms USING (room_id) JOIN hotel USING (hotel_key)
WHERE stay_date IS NOT NULL
GROUP BY stay_year, ROLLUP (province, city)
