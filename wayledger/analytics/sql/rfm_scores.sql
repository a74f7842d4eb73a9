-- The fifth of all guests that each guest falls in, on each of the three measures.
WITH profile AS (
    SELECT guest_id, max(stay_date) AS last_stay, count(*) AS frequency,
           coalesce(sum(prices), 0)::DECIMAL(20, 2) AS monetary
    FROM hotel_reservations WHERE guest_id IS NOT NULL AND stay_date IS NOT NULL GROUP BY guest_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_stay) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM profile
