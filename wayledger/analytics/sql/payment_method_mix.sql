-- Bookings and amounts per month of the first payment and method of the latest.
WITH booking AS (
    SELECT pay_method, amount, date_trunc('month', min(received_at) OVER log)::DATE AS month,
           received_at > min(received_at) OVER log AS was_corrected
    FROM all_reserve
    WINDOW log AS (PARTITION BY reservation_id)
    QUALIFY row_number() OVER (log ORDER BY received_at DESC) = 1
)
SELECT month, pay_method, count(*) AS bookings, count(*) FILTER (was_corrected) AS corrected,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS paid,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS percentage
FROM booking
GROUP BY month, pay_method
