-- The rows and prices per month that a later version of the same stay or rental supersedes.
WITH version AS (
    SELECT 'hotel_reservations' AS table_name, stay_date AS day, prices,
           id < max(id) OVER (PARTITION BY reservation_id, guest_id, room_id, stay_date) AS old
    FROM hotel_reservations
    UNION ALL
    SELECT 'rent_reservations', rent_date, prices,
           id < max(id) OVER (PARTITION BY reservation_id, guest_id, car_id, rent_date)
    FROM rent_reservations
)
SELECT table_name, date_trunc('month', day)::DATE AS month, count(*) AS row_count,
       count(*) FILTER (old) AS resent_rows, coalesce(sum(prices), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(prices) FILTER (old), 0)::DECIMAL(20, 2) AS overstated_revenue
FROM version
GROUP BY ALL
