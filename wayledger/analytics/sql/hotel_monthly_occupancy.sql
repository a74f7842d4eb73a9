-- The share of each hotel's room nights that is taken per month, counted night by night.
WITH held AS (
    SELECT room_id, stay_date + unnest(range(nights))::INTEGER AS night
    FROM hotel_reservations WHERE stay_date IS NOT NULL AND nights BETWEEN 1 AND 365
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY hotel_key) AS room_count FROM rooms WHERE hotel_key IS NOT NULL
)
SELECT hotel_key, month, room_count, count(*) AS room_nights,
       100 * count(*) / (room_count * day(last_day(month))) AS occupancy_rate
FROM (SELECT DISTINCT room_id, night, date_trunc('month', night)::DATE AS month FROM held)
JOIN sized USING (room_id)
GROUP BY hotel_key, month, room_count
