-- One company per state with a car, at the first office of that state.
WITH car AS (
    SELECT * REPLACE (upper(state) AS state) FROM vehicle_listings
    WHERE listing_id IS NOT NULL
      AND 'NA' NOT IN (state, manufacturer, model, car_condition, cylinders, fuel, paint_color, body_type)
      AND regexp_full_match(model_year, '[0-9]{1,9}') AND regexp_full_match(odometer, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY line_no) = 1
),
company_number AS (
    SELECT state, row_number() OVER (ORDER BY min(line_no)) AS car_company_id FROM car GROUP BY state
),
office AS (
    SELECT * FROM company_addresses
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY line_no) = 1
)
SELECT car_company_id, name, address, city, state, 'United States' AS country, zip AS zip_code
FROM company_number LEFT JOIN office USING (state)
WHERE coalesce(length(name), 0) <= 100
  AND coalesce(length(address), 0) <= 100
  AND coalesce(length(city), 0) <= 50
  AND coalesce(length(state), 0) <= 50
  AND coalesce(length(zip), 0) <= 10
