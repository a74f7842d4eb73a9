-- The rentals of both deliveries, each id once, numbered through the first and on through the second.
WITH second AS (
    FROM next_rental_rows
    WHERE source = 'rent_reservations' AND id IS NOT NULL AND received_at IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
),
accepted AS (
    FROM (SELECT 1 AS batch, * FROM rent_reservations UNION ALL BY NAME SELECT 2 AS batch, * FROM second)
    WHERE reservation_id IS NOT NULL
    QUALIFY batch = min(batch) OVER (PARTITION BY id)
)
SELECT row_number() OVER (ORDER BY batch, id) AS serial_id, batch, id AS source_id, reservation_id,
       guest_id, car_id, rent_date AS date, duration, prices
FROM accepted
