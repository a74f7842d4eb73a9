-- The rentals whose booking, guest and car are known, with the car's number.
WITH car AS (
    SELECT * REPLACE (upper(state) AS state) FROM vehicle_listings
    WHERE listing_id IS NOT NULL
      AND 'NA' NOT IN (state, manufacturer, model, car_condition, cylinders, fuel, paint_color, body_type)
      AND regexp_full_match(model_year, '[0-9]{1,9}') AND regexp_full_match(odometer, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY line_no) = 1
),
numbered_car AS (SELECT *, row_number() OVER (ORDER BY line_no) AS number FROM car)
SELECT id, reservation_id, guest_id, number AS car_id, rent_date AS date, duration, prices
FROM rent_reservations rental LEFT JOIN numbered_car ON rental.car_id = listing_id
WHERE reservation_id IN (SELECT reservation_id FROM all_reserve)
  AND (guest_id IS NULL OR guest_id IN (SELECT guest_id FROM guests))
  AND (rental.car_id IS NULL OR number IS NOT NULL)
