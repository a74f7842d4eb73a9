-- Each hotel's revenue per month, with every stay's price dealt out night by night in whole cents.
WITH stay AS (
    SELECT room_id, stay_date, (prices * 100)::BIGINT AS cents,
           if(nights > DATE '9999-12-31' - stay_date, last_day(stay_date) - stay_date + 1, nights) AS nights
    FROM hotel_reservations WHERE stay_date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY reservation_id, guest_id, room_id, stay_date)
),
night AS (
    SELECT *, unnest(range(nights)) AS earlier FROM stay WHERE nights > 0 AND cents > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY hotel_key) AS room_count FROM rooms WHERE hotel_key IS NOT NULL
)
SELECT hotel_key, month, count(DISTINCT (room_id, stay_date + earlier::INTEGER)) AS nights_sold,
       count(*) - nights_sold AS overbooked_nights,
       (sum(cents * (earlier + 1) // nights - cents * earlier // nights)::BIGINT * 0.01)::DECIMAL(20, 2)
           AS revenue,
       revenue / count(*) AS average_daily_rate,
       average_daily_rate * nights_sold / (room_count * day(last_day(month))) AS revenue_per_available_room
FROM (SELECT *, date_trunc('month', stay_date + earlier::INTEGER)::DATE AS month FROM night)
JOIN sized USING (room_id)
GROUP BY hotel_key, month, room_count
