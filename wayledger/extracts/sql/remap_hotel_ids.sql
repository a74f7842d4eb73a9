-- The feed's and the rooms' hotel keys, replaced by their numbers where they have one.
WITH hotel_number AS (
    SELECT hotel_key, row_number() OVER (ORDER BY min(line_no)) AS hotel_id
    FROM hotel_review_feed WHERE hotel_key IS NOT NULL GROUP BY hotel_key
),
keyed AS (
    SELECT 'hotel_review_feed' AS table_name, line_no AS row_id, hotel_key FROM hotel_review_feed
    UNION ALL SELECT 'rooms', room_id, hotel_key FROM rooms
)
SELECT table_name, row_id, coalesce(hotel_id::VARCHAR, hotel_key) AS hotel_ref,
       hotel_id IS NOT NULL AS mapped
FROM keyed LEFT JOIN hotel_number USING (hotel_key)
