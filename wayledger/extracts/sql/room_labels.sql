-- Each room's label, and the number of rooms in its hotel that have it.
WITH labelled AS (
    SELECT *, concat_ws('-', coalesce(room_type, 'NA'), coalesce(room_no, 'NA'),
                        coalesce(if(occupancy BETWEEN 0 AND 9, '0', '') || occupancy, 'NA')) AS label
    FROM rooms
)
SELECT room_id, label, count(*) OVER (PARTITION BY hotel_key, label) AS same_label
FROM labelled
