-- Hotel revenue per loyalty group.
SELECT loyalty_group, sum(prices)::DECIMAL(20, 2) AS total_revenue
FROM hotel_reservations JOIN user_loyalty USING (guest_id)
GROUP BY loyalty_group
ORDER BY 2 DESC NULLS FIRST
