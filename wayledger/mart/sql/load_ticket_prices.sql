-- The tickets whose booking and flight are in the sources.
SELECT * FROM ticket_prices
WHERE reservation_id IN (SELECT reservation_id FROM all_reserve)
  AND (flight_id IS NULL OR flight_id IN (SELECT flight_id FROM flight_feed))
  AND coalesce(length(classes), 0) <= 50
