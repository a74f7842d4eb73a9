-- Average score and number of rentals of each rented car model.
WITH car AS (
    SELECT * REPLACE (upper(state) AS state) FROM vehicle_listings
    WHERE listing_id IS NOT NULL
      AND 'NA' NOT IN (state, manufacturer, model, car_condition, cylinders, fuel, paint_color, body_type)
      AND regexp_full_match(model_year, '[0-9]{1,9}') AND regexp_full_match(odometer, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY line_no) = 1
),
verdict AS (
    SELECT id,
       CASE reviews WHEN 'Great experience!' THEN 5 WHEN 'Good service' THEN 4
                    WHEN 'Average' THEN 3 ELSE 1 END AS score
    FROM rent_reservations
    WHERE reviews IS NOT NULL AND guest_id IS NOT NULL AND rent_date IS NOT NULL AND duration IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY guest_id, car_id, rent_date - DATE '1970-01-01' + duration ORDER BY id
    ) = 1
)
SELECT manufacturer, model, coalesce(avg(score), 0) AS avg_rating, count(*) AS total_rentals
FROM rent_reservations JOIN car ON car_id = listing_id LEFT JOIN verdict USING (id)
GROUP BY manufacturer, model
ORDER BY 3 DESC, 4 DESC
