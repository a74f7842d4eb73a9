-- Trips as runs of consecutive days on which a guest has an activity.
WITH activity AS (
    SELECT 'hotel' AS service, guest_id, stay_date AS day, nights AS days, prices FROM hotel_reservations
    UNION ALL SELECT 'rent', guest_id, rent_date, duration, prices FROM rent_reservations
    UNION ALL SELECT 'flight', passenger_id, flight_date, 0, NULL FROM flight_feed
),
busy AS (
    SELECT DISTINCT guest_id,
           day + unnest(generate_series(0, if(days BETWEEN 0 AND 365, days, 0)))::INTEGER AS day
    FROM activity WHERE guest_id IS NOT NULL AND activity.day IS NOT NULL
),
run AS (
    SELECT *, day - (row_number() OVER (PARTITION BY guest_id ORDER BY day))::INTEGER AS run_id FROM busy
)
SELECT guest_id, min(day) AS trip_start, max(day) AS trip_end, count(*) FILTER (service = 'hotel') AS stays,
       count(*) FILTER (service = 'rent') AS rentals, count(*) FILTER (service = 'flight') AS flights
FROM run LEFT JOIN activity USING (guest_id, day)
GROUP BY guest_id, run_id
