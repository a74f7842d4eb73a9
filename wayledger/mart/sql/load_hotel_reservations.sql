-- The stays whose booking, guest and room are in the sources.
SELECT id, reservation_id, guest_id, room_id, stay_date AS date, nights, prices
FROM hotel_reservations
WHERE reservation_id IN (SELECT reservation_id FROM all_reserve)
  AND (guest_id IS NULL OR guest_id IN (SELECT guest_id FROM guests))
  AND (room_id IS NULL OR room_id IN (SELECT room_id FROM rooms))
