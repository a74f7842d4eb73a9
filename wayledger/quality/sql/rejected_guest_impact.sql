-- The rows and revenue that depend on guests without a phone.
WITH lost_guest AS (SELECT guest_id FROM guests WHERE phone IS NULL),
lost_flight AS (SELECT flight_id FROM flight_feed WHERE passenger_id IN (FROM lost_guest))
SELECT 'guests' AS table_name, count(*) AS total_rows, count(*) FILTER (phone IS NULL) AS lost_rows,
       0::DECIMAL(20, 2) AS lost_revenue
FROM guests
UNION ALL
SELECT 'user_loyalty', count(*), count(*) FILTER (lost), 0
FROM (SELECT *, guest_id IN (FROM lost_guest) AS lost FROM user_loyalty)
UNION ALL
SELECT 'hotel_reservations', count(*), count(*) FILTER (lost), coalesce(sum(prices) FILTER (lost), 0)::DECIMAL(20, 2)
FROM (SELECT *, guest_id IN (FROM lost_guest) AS lost FROM hotel_reservations)
UNION ALL
SELECT 'rent_reservations', count(*), count(*) FILTER (lost), coalesce(sum(prices) FILTER (lost), 0)::DECIMAL(20, 2)
FROM (SELECT *, guest_id IN (FROM lost_guest) AS lost FROM rent_reservations)
UNION ALL
SELECT 'hotel_review_feed', count(*), count(*) FILTER (lost), 0
FROM (SELECT *, guest_id IN (FROM lost_guest) AS lost FROM hotel_review_feed)
UNION ALL
SELECT 'flight_feed', count(*), count(*) FILTER (lost), 0
FROM (SELECT *, passenger_id IN (FROM lost_guest) AS lost FROM flight_feed)
UNION ALL
SELECT 'ticket_prices', count(*), count(*) FILTER (lost), coalesce(sum(prices) FILTER (lost), 0)::DECIMAL(20, 2)
FROM (SELECT *, flight_id IN (FROM lost_flight) AS lost FROM ticket_prices)
UNION ALL
SELECT 'flight_reviews', count(*), count(*) FILTER (lost), 0
FROM (SELECT *, passenger_id IN (FROM lost_guest) OR flight_id IN (FROM lost_flight) AS lost FROM flight_reviews)
