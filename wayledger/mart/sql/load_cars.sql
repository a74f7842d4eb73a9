-- Each vehicle's first complete listing, numbered before too long texts are left out.
WITH car AS (
    SELECT * REPLACE (upper(state) AS state) FROM vehicle_listings
    WHERE listing_id IS NOT NULL
      AND 'NA' NOT IN (state, manufacturer, model, car_condition, cylinders, fuel, paint_color, body_type)
      AND regexp_full_match(model_year, '[0-9]{1,9}') AND regexp_full_match(odometer, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY line_no) = 1
),
numbered_car AS (SELECT *, row_number() OVER (ORDER BY line_no) AS number FROM car),
company_number AS (
    SELECT state, row_number() OVER (ORDER BY min(line_no)) AS car_company_id FROM car GROUP BY state
)
SELECT number AS car_id, car_company_id, model_year::INTEGER AS year, manufacturer, model,
       car_condition AS condition, cylinders, fuel, odometer::INTEGER AS odometer, paint_color,
       body_type AS type
FROM numbered_car JOIN company_number USING (state)
WHERE greatest(length(manufacturer), length(model), length(car_condition), length(cylinders),
               length(fuel), length(paint_color), length(body_type)) <= 255
