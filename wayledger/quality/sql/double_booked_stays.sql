-- The stays that share nights in their room with another booking, compared pair by pair.
WITH held AS (
    SELECT *, stay_date + unnest(range(nights))::INTEGER AS night
    FROM hotel_reservations WHERE nights BETWEEN 1 AND 365
)
SELECT own.id, own.room_id, own.stay_date, count(DISTINCT own.night)::INTEGER AS shared_nights
FROM held own JOIN held rival
  ON own.room_id = rival.room_id AND own.night = rival.night AND own.reservation_id <> rival.reservation_id
GROUP BY ALL
