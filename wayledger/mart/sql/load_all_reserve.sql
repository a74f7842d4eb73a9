-- Each booking's latest payment, if it fits the table.
WITH latest_payment AS (
    SELECT * FROM all_reserve
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY received_at DESC) = 1
)
SELECT reservation_id, pay_method, amount::DECIMAL(10, 2) AS amount
FROM latest_payment
WHERE coalesce(length(pay_method), 0) <= 20 AND coalesce(abs(amount), 0) < 100000000
