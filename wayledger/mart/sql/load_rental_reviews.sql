-- The first verdict per known guest, car and day of return, with its score.
WITH car AS (
    SELECT * REPLACE (upper(state) AS state) FROM vehicle_listings
    WHERE listing_id IS NOT NULL
      AND 'NA' NOT IN (state, manufacturer, model, car_condition, cylinders, fuel, paint_color, body_type)
      AND regexp_full_match(model_year, '[0-9]{1,9}') AND regexp_full_match(odometer, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY line_no) = 1
),
numbered_car AS (SELECT *, row_number() OVER (ORDER BY line_no) AS number FROM car),
returned AS (
    SELECT * FROM rent_reservations
    WHERE duration BETWEEN DATE '0001-01-01' - rent_date AND DATE '9999-12-31' - rent_date
)
SELECT guest_id, number AS car_id, rent_date + duration AS date, reviews,
       CASE reviews WHEN 'Great experience!' THEN 5 WHEN 'Good service' THEN 4
                    WHEN 'Average' THEN 3 ELSE 1 END AS rating_score
FROM returned JOIN numbered_car ON returned.car_id = listing_id
WHERE reviews IS NOT NULL AND guest_id IN (SELECT guest_id FROM guests)
QUALIFY row_number() OVER (PARTITION BY guest_id, number, rent_date + duration ORDER BY id) = 1
