-- Source keys that are repeated or partly null.
WITH source_key(table_name, key_1, key_2, key_3, has_null) AS (
    SELECT 'hotel_review_feed', hotel_key, guest_id::VARCHAR, review_date,
           hotel_key IS NULL OR guest_id IS NULL OR review_date IS NULL
    FROM hotel_review_feed
    UNION ALL
    SELECT 'flight_reviews', flight_id::VARCHAR, passenger_id::VARCHAR, review_date::VARCHAR,
           flight_id IS NULL OR passenger_id IS NULL OR review_date IS NULL
    FROM flight_reviews
    UNION ALL
    SELECT 'all_reserve', reservation_id::VARCHAR, NULL, NULL, reservation_id IS NULL FROM all_reserve
    UNION ALL
    SELECT 'vehicle_listings', listing_id::VARCHAR, NULL, NULL, listing_id IS NULL FROM vehicle_listings
)
SELECT table_name, key_1, key_2, key_3, count(*) AS row_count, has_null
FROM source_key
GROUP BY table_name, key_1, key_2, key_3, has_null
HAVING count(*) > 1 OR has_null
