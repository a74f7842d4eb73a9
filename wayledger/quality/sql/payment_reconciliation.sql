-- The bookings whose latest payment and lines disagree.
WITH latest_payment AS (
    SELECT * FROM all_reserve
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY received_at DESC) = 1
),
bill AS (
    SELECT reservation_id, sum(prices) AS total, count(*) AS items
    FROM (SELECT reservation_id, prices FROM hotel_reservations
          UNION ALL SELECT reservation_id, prices FROM rent_reservations
          UNION ALL SELECT reservation_id, prices FROM ticket_prices)
    WHERE reservation_id IS NOT NULL GROUP BY reservation_id
)
SELECT reservation_id, amount AS paid, coalesce(total, 0)::DECIMAL(20, 2) AS billed,
       coalesce(items, 0) AS lines,
       CASE WHEN received_at IS NULL THEN 'no_payment' WHEN items IS NULL THEN 'no_lines'
            WHEN amount IS NULL THEN 'no_amount' WHEN amount > billed THEN 'overpaid'
            WHEN amount < billed THEN 'underpaid' END AS status
FROM latest_payment FULL JOIN bill USING (reservation_id)
WHERE status IS NOT NULL
