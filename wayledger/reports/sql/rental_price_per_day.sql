-- Each rental's daily price, divided in whole cents so that halves go away from zero.
WITH car AS (
    SELECT * REPLACE (upper(state) AS state) FROM vehicle_listings
    WHERE listing_id IS NOT NULL
      AND 'NA' NOT IN (state, manufacturer, model, car_condition, cylinders, fuel, paint_color, body_type)
      AND regexp_full_match(model_year, '[0-9]{1,9}') AND regexp_full_match(odometer, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY line_no) = 1
),
office AS (
    SELECT * FROM company_addresses
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY line_no) = 1
),
rental AS (
    SELECT *, (prices * 100)::BIGINT AS cents, nullif(duration, 0)::BIGINT AS days FROM rent_reservations
)
SELECT name AS company_name, rent_date AS date,
       (sign(cents) * sign(days) * ((2 * abs(cents) + abs(days)) // (2 * abs(days))) * 0.01)::DECIMAL(10, 2)
           AS price_per_day,
       city
FROM rental JOIN car ON car_id = listing_id LEFT JOIN office USING (state)
ORDER BY city NULLS LAST, company_name NULLS LAST, date NULLS LAST
