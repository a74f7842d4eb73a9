-- Lowest, median and highest fare per route and class.
SELECT departure, destination_city, classes, count(*) AS tickets, min(prices) AS min_price,
       median((prices * 100)::BIGINT) / 100 AS median_price, max(prices) AS max_price
FROM ticket_prices JOIN flight_feed USING (flight_id)
WHERE prices > 0 AND departure IS NOT NULL AND destination_city IS NOT NULL
GROUP BY ALL
