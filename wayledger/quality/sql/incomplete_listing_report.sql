-- Vehicle lines by the needed columns that they lack.
SELECT concat_ws(',',
           if(listing_id IS NULL, 'listing_id', NULL),
           if(state <> 'NA', NULL, 'state'),
           if(regexp_full_match(model_year, '[0-9]{1,9}'), NULL, 'model_year'),
           if(manufacturer <> 'NA', NULL, 'manufacturer'),
           if(model <> 'NA', NULL, 'model'),
           if(car_condition <> 'NA', NULL, 'car_condition'),
           if(cylinders <> 'NA', NULL, 'cylinders'),
           if(fuel <> 'NA', NULL, 'fuel'),
           if(regexp_full_match(odometer, '[0-9]{1,9}'), NULL, 'odometer'),
           if(paint_color <> 'NA', NULL, 'paint_color'),
           if(body_type <> 'NA', NULL, 'body_type')
       ) AS missing_columns,
       count(*) AS row_count, count(DISTINCT listing_id) AS vehicles
FROM vehicle_listings
GROUP BY missing_columns
