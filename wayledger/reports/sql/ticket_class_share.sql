-- Tickets per loyalty group and class, and their share of the group's tickets.
SELECT DISTINCT loyalty_group, classes, count(*) OVER same_class AS total_tickets,
       100 * count(*) OVER same_class / count(*) OVER same_group AS percentage
FROM ticket_prices JOIN flight_feed USING (flight_id) JOIN user_loyalty ON passenger_id = guest_id
WHERE passenger_id IN (SELECT guest_id FROM guests)
WINDOW same_group AS (PARTITION BY loyalty_group), same_class AS (PARTITION BY loyalty_group, classes)
ORDER BY 1 NULLS LAST, 2 NULLS LAST
