-- The full retention triangle over all services.
WITH activity AS (
    SELECT 'hotel' AS service, guest_id, stay_date AS day, nights AS days, prices FROM hotel_reservations
    UNION ALL SELECT 'rent', guest_id, rent_date, duration, prices FROM rent_reservations
    UNION ALL SELECT 'flight', passenger_id, flight_date, 0, NULL FROM flight_feed
),
aged AS (
    SELECT guest_id, day, date_trunc('month', min(day) OVER (PARTITION BY guest_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, day) AS months_since
    FROM activity WHERE guest_id IS NOT NULL AND day IS NOT NULL
),
triangle AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(day) FROM aged))))
               AS months_since
    FROM (SELECT cohort_month, count(DISTINCT guest_id) AS cohort_size FROM aged GROUP BY 1)
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size,
       count(DISTINCT guest_id) AS active_guests,
       100 * count(DISTINCT guest_id) / cohort_size AS retention_rate
FROM triangle LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY 1, 2, 3
