-- Revenue per loyalty group and service.
WITH line AS (
    SELECT 'hotel' AS service, guest_id, prices FROM hotel_reservations
    UNION ALL SELECT 'rent', guest_id, prices FROM rent_reservations
    UNION ALL SELECT 'flight', passenger_id, prices FROM ticket_prices LEFT JOIN flight_feed USING (flight_id)
)
SELECT loyalty_group, service, count(*) AS lines, coalesce(sum(prices), 0)::DECIMAL(20, 2) AS revenue,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY loyalty_group), 0) AS percentage
FROM line LEFT JOIN user_loyalty USING (guest_id)
GROUP BY loyalty_group, service
