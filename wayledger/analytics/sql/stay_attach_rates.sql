-- Stays per month, and those with a flight or a car of the same guest.
WITH attached AS (
    SELECT stay_date,
           EXISTS (FROM flight_feed
                   WHERE passenger_id = stay.guest_id AND stay_date - flight_date IN (0, 1)) AS flew,
           EXISTS (FROM rent_reservations rental
                   WHERE rental.guest_id = stay.guest_id AND rent_date - stay_date BETWEEN 0 AND nights) AS drove
    FROM hotel_reservations stay
    WHERE guest_id IS NOT NULL AND stay_date IS NOT NULL AND nights >= 1
)
SELECT date_trunc('month', stay_date)::DATE AS month, count(*) AS stays,
       count(*) FILTER (flew) AS with_flight, count(*) FILTER (drove) AS with_car,
       count(*) FILTER (flew AND drove) AS with_both,
       100 * count(*) FILTER (flew OR drove) / count(*) AS attach_rate
FROM attached
GROUP BY month
