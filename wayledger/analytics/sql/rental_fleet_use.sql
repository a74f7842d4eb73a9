-- Cars, rentals and revenue per state.
WITH car AS (
    SELECT * REPLACE (upper(state) AS state) FROM vehicle_listings
    WHERE listing_id IS NOT NULL
      AND 'NA' NOT IN (state, manufacturer, model, car_condition, cylinders, fuel, paint_color, body_type)
      AND regexp_full_match(model_year, '[0-9]{1,9}') AND regexp_full_match(odometer, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY line_no) = 1
)
SELECT state, count(DISTINCT listing_id) AS cars, count(DISTINCT car_id) AS rented_cars,
       count(id) AS rentals, coalesce(sum(duration) FILTER (duration > 0), 0)::BIGINT AS rental_days,
       coalesce(sum(prices), 0)::DECIMAL(20, 2) AS revenue,
       100 * (cars - rented_cars) / cars AS idle_percentage
FROM car LEFT JOIN rent_reservations ON car_id = listing_id
GROUP BY state
