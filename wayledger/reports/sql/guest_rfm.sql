-- Recency, frequency and monetary value per guest.
SELECT guest_id,
       date_diff('second', max(stay_date)::TIMESTAMP, TIMESTAMP '2023-01-01 12:00:00') / 86400 AS recency,
       count(*) AS frequency, sum(prices)::DECIMAL(20, 2) AS monetary
FROM hotel_reservations
GROUP BY guest_id
ORDER BY guest_id NULLS LAST
