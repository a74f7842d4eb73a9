-- Bookings and revenue on every day from 2017 to 2022.
WITH activity AS (
    SELECT 'hotel' AS service, guest_id, stay_date AS day, nights AS days, prices FROM hotel_reservations
    UNION ALL SELECT 'rent', guest_id, rent_date, duration, prices FROM rent_reservations
    UNION ALL SELECT 'flight', passenger_id, flight_date, 0, NULL FROM flight_feed
),
calendar AS (
    SELECT unnest(generate_series(DATE '2017-01-01', DATE '2022-12-31', INTERVAL 1 DAY))::DATE AS day
)
SELECT day AS date, count(*) FILTER (service = 'hotel') AS stays,
       count(*) FILTER (service = 'rent') AS rentals, count(*) FILTER (service = 'flight') AS flights,
       coalesce(sum(prices), 0)::DECIMAL(22, 2) AS revenue,
       (sum(revenue) OVER (ORDER BY day ROWS 6 PRECEDING))::DECIMAL(32, 2) AS revenue_7d
FROM calendar LEFT JOIN activity USING (day)
GROUP BY day
