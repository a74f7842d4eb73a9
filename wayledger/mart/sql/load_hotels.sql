-- The hotels of the review feed, numbered before those with too long a text are left out.
WITH hotel AS (
    SELECT * FROM hotel_review_feed
    WHERE hotel_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY line_no) = 1
)
SELECT hotel_id, name, address, city, province AS state, country, postal_code AS zip_code, stars
FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS hotel_id FROM hotel)
WHERE coalesce(length(name), 0) <= 100
  AND coalesce(length(address), 0) <= 100
  AND coalesce(length(city), 0) <= 50
  AND coalesce(length(province), 0) <= 50
  AND coalesce(length(country), 0) <= 50
  AND coalesce(length(postal_code), 0) <= 10
