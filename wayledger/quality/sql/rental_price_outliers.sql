-- The rentals priced below 20 or above 40 a day.
WITH tariff AS (
    SELECT *, (20::BIGINT * duration)::DECIMAL(14, 2) AS min_price,
              (40::BIGINT * duration)::DECIMAL(14, 2) AS max_price
    FROM rent_reservations WHERE duration >= 1
)
SELECT id, prices, min_price, max_price,
       (prices - least(greatest(prices, min_price), max_price))::DECIMAL(14, 2) AS deviation
FROM tariff
WHERE deviation <> 0
