-- Source values that the mart's number columns can't hold.
WITH integer_text(table_name, column_name, row_id, raw_value) AS (
    SELECT 'rooms', 'room_no', room_id, room_no FROM rooms
    UNION ALL SELECT 'vehicle_listings', 'model_year', line_no, model_year FROM vehicle_listings
    UNION ALL SELECT 'vehicle_listings', 'odometer', line_no, odometer FROM vehicle_listings
)
SELECT table_name, column_name, row_id, raw_value,
       if(regexp_full_match(raw_value, ' *[+-]?[0-9]+ *'), 'out_of_range', 'not_a_number') AS reason
FROM integer_text
WHERE trim(raw_value, ' ') NOT IN ('', 'NA')
  AND (reason = 'not_a_number' OR try_cast(raw_value AS INTEGER) IS NULL)
UNION ALL
SELECT 'all_reserve', 'amount', reservation_id, amount::VARCHAR, 'out_of_range'
FROM all_reserve WHERE abs(amount) >= 100000000
UNION ALL
SELECT 'hotel_review_feed', 'review_rating', line_no, review_rating::VARCHAR, 'out_of_range'
FROM hotel_review_feed WHERE abs(review_rating) >= 9.95
