-- Each guest's spend per service, with their loyalty group and points.
WITH line AS (
    SELECT 'hotel' AS service, guest_id, prices FROM hotel_reservations
    UNION ALL SELECT 'rent', guest_id, prices FROM rent_reservations
    UNION ALL SELECT 'flight', passenger_id, prices FROM ticket_prices LEFT JOIN flight_feed USING (flight_id)
)
SELECT guest_id,
       coalesce(sum(prices) FILTER (service = 'hotel'), 0)::DECIMAL(20, 2) AS hotel_spend,
       coalesce(sum(prices) FILTER (service = 'rent'), 0)::DECIMAL(20, 2) AS rent_spend,
       coalesce(sum(prices) FILTER (service = 'flight'), 0)::DECIMAL(20, 2) AS flight_spend,
       coalesce(sum(prices), 0)::DECIMAL(22, 2) AS total_spend,
       loyalty_group, activity AS loyalty_points
FROM guests LEFT JOIN line USING (guest_id) LEFT JOIN user_loyalty USING (guest_id)
GROUP BY ALL
