-- The rooms with an integer number and a hotel that is known or not given.
WITH hotel_number AS (
    SELECT hotel_key, row_number() OVER (ORDER BY min(line_no)) AS hotel_id
    FROM hotel_review_feed WHERE hotel_key IS NOT NULL GROUP BY hotel_key
)
SELECT room_id, trim(room_no)::INTEGER AS room_no, hotel_id, room_type, occupancy
FROM rooms LEFT JOIN hotel_number USING (hotel_key)
WHERE (hotel_key IS NULL OR hotel_id IS NOT NULL)
  AND (rooms.room_no IS NULL OR regexp_full_match(rooms.room_no, ' *[0-9]{1,9} *'))
  AND coalesce(length(room_type), 0) <= 50
