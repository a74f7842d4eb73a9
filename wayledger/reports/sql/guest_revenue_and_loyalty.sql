-- Each guest's three sums, each multiplied by the row counts of the other two tables.
WITH figures AS (
    SELECT guest_id, first_name || ' ' || last_name AS guest_name,
           (SELECT activity FROM user_loyalty WHERE guest_id = own.guest_id) AS points,
           (SELECT {n: greatest(count(*), 1), total: sum(prices)} FROM hotel_reservations
            WHERE guest_id = own.guest_id) AS stays,
           (SELECT {n: greatest(count(*), 1), total: sum(prices)} FROM ticket_prices
            WHERE reservation_id = own.guest_id) AS tickets,
           (SELECT {n: greatest(count(*), 1), total: sum(prices)} FROM rent_reservations
            WHERE guest_id = own.guest_id) AS rentals
    FROM guests own
)
SELECT guest_id, guest_name,
       stays.total * tickets.n * rentals.n + tickets.total * stays.n * rentals.n
           + rentals.total * stays.n * tickets.n AS total_revenue,
       points::DECIMAL(38, 2) * stays.n * tickets.n * rentals.n AS total_loyalty_points
FROM figures
ORDER BY 3 DESC NULLS FIRST
