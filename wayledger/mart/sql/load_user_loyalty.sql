-- The loyalty rows of known guests whose group name fits.
SELECT * FROM user_loyalty
WHERE guest_id IN (SELECT guest_id FROM guests) AND coalesce(length(loyalty_group), 0) <= 50
