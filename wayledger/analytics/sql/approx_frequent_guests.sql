-- The guests with at least a thousandth of all stays.
SELECT guest_id, count(*) AS stays, (SELECT count(guest_id) FROM hotel_reservations) AS total_stays
FROM hotel_reservations
WHERE guest_id IS NOT NULL
GROUP BY guest_id
HAVING count(*) * 1000 >= (SELECT count(guest_id) FROM hotel_reservations)
