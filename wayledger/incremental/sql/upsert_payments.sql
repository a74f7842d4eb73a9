-- Each booking's latest payment, from the whole log at once.
SELECT reservation_id, pay_method, amount,
       min(received_at) OVER (PARTITION BY reservation_id) AS first_received_at, received_at AS updated_at
FROM all_reserve
QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY received_at DESC) = 1
