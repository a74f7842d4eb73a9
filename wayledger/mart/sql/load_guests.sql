-- The accounts that have a phone and whose texts fit.
SELECT * FROM guests
WHERE phone IS NOT NULL
  AND coalesce(length(username), 0) <= 50
  AND coalesce(length(first_name), 0) <= 50
  AND coalesce(length(last_name), 0) <= 50
  AND coalesce(length(nationality), 0) <= 50
  AND coalesce(length(gender), 0) <= 10
  AND coalesce(length(email), 0) <= 100
  AND coalesce(length(phone), 0) <= 20
